"""Tests that chunks match the reference token IDs and packing matches naive best-fit."""

from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronoledger.llm import tokenizing
from chronoledger.llm.packing import best_fit, pack, build_sequences
from chronoledger.llm.tokenizing import TOKEN, token_pieces, tokenizer_file
from tests.llm.support import make_documents, prose, table, with_conflicting_columns
from tests.support.comparing import values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
CHUNK_SCHEMA = "doc_id long, start long, length long"

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\x1c.,'1aZé߿語😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@cache
def encoders(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokenizing._get_encoder(tokenizer_json)


def reference_token_ids(text, name=BYTE_LEVEL):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_word_cache_does_not_change_token_ids(name, texts):
    ids, ends = encoders(name)[1].encode(pa.array(["skipped", *texts])[1:])
    assert [tokens.tolist() for tokens in np.split(ids, ends[:-1])] == [
        reference_token_ids(t, name) for t in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    for text in (prose("full", 500), prose("full", 500), ""):
        assert encoders(BYTE_LEVEL)[1].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 21]))
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(lengths, window):
    remaining = {}
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, window)):
        best_capacity = min(
            (free for free in remaining.values() if free >= length), default=window
        )
        assert window - offset == remaining.get(bin_id, window) == best_capacity
        remaining[bin_id] = best_capacity - length


def test_chunk_longer_than_window_raises():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([9], 8)


def test_documents_round_trip_through_packed_sequences(spark):
    window = 48
    texts = [
        None,
        "",
        " a" * (window - 1),
        " a" * window,
        prose(0, 30_000),
        "x" * 50_000,
    ]
    texts += [prose(n, n % 30 + 1) for n in range(200)]
    chunks = token_pieces(
        make_documents(spark, texts), tokenizer_file(BYTE_LEVEL), window, end_id=1
    )
    packed = pack(chunks, window, pieces_per_group=1000)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed, window, pad_id=7).collect()
    }

    tokens_by_doc = defaultdict(list)
    token_counts = Counter()
    for chunk in sorted(packed.collect()):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.length == min(window, chunk.doc_tokens - chunk.start)
        assert chunk.offset in sequences[chunk.sequence_id].offsets
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, TOKEN)
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        token_counts[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == {
        n: [*reference_token_ids(text), 1] for n, text in enumerate(texts)
    }
    for sequence_id, sequence in sequences.items():
        padding = (
            0 if sequence.n_tokens.bit_count() == 1 else window - sequence.n_tokens
        )
        assert (
            np.frombuffer(sequence.ids, TOKEN)[token_counts[sequence_id] :].tolist()
            == [7] * padding
        )
    assert sum(token_counts.values()) > 0.99 * window * len(sequences)


def test_pack_breaks_ties_by_doc_id_and_keeps_extra_columns(spark):
    rows = [(2, 0, 5), (1, 0, 5), (None, 0, 5), (3, 0, 3), (4, 0, None), (5, 0, 0)]
    chunks = with_conflicting_columns(
        table(spark, CHUNK_SCHEMA, rows), "group", "row", "_metadata", "OFFSET"
    )
    assert values(pack(chunks, 8), "doc_id", "sequence_id", "offset", "`group`") == [
        (None, 0, 0, "mine"),
        (1, 1, 0, "mine"),
        (2, 2, 0, "mine"),
        (3, 2, 5, "mine"),
    ]


def test_duplicate_chunks_are_balanced_across_groups(spark):
    packed = pack(
        table(spark, CHUNK_SCHEMA, [(1, 0, 4)] * 2000), 8, pieces_per_group=100
    )
    group_sizes = Counter(values(packed, "shiftright(sequence_id, 32)"))
    assert sum(group_sizes.values()) == 2000
    assert max(group_sizes.values()) < 150


def test_empty_input_returns_no_chunks(spark):
    chunks = token_pieces(
        make_documents(spark, []), tokenizer_file(BYTE_LEVEL), 8, end_id=1
    )
    assert pack(chunks, 8).collect() == []
