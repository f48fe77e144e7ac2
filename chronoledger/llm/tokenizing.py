"""Tokenize texts and split the token ids into pieces of at most one context window."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chronoledger.llm.columns import valid_utf8
from chronoledger.llm.workers import blocks, prepare_workers

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Size limit of each worker's cache of words and their token ids.
REMEMBERED_BYTES = 8 << 20

_WORDS_PER_CALL = 32
_BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
_PLAIN_ADDED_TOKEN = re.compile(r"[\w<>|/\[\]]+", re.ASCII)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, window_size: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into full windows and a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``ids`` holds packed ``TOKEN`` values.
    ``end_id`` is appended to every document, so a null or empty ``text`` produces only that token.
    The ``tokenizers`` file is needed only on the driver. Rows are processed independently, even if
    they share an id, and other columns are dropped.
    """
    prepare_workers(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, end_offsets = encoder.encode(batch["text"][block])
                doc_lengths = np.diff(end_offsets, prepend=0) + 1
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    np.insert(ids, end_offsets, end_id),
                    doc_lengths,
                    window_size,
                )

    texts = docs.select("doc_id", valid_utf8("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Split concatenated token ids into per-document pieces of at most ``window_size`` tokens."""
    piece_counts = -(-doc_lengths // window_size)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    start = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * window_size
    length = np.minimum(window_size, doc_lengths[doc_indices] - start)
    offsets = np.append(0, np.cumsum(length) * TOKEN.itemsize)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": _to_binary_array(ids, offsets).cast(pa.binary()),
        }
    )


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's bytes and value offsets. This is the inverse of ``_to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, content = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class _TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN
        )
        return ids, np.cumsum([len(encoding) for encoding in encodings], dtype=np.int64)


class _WordEncoder(_TextEncoder):
    """Produces the same ids several times faster by encoding each distinct word only once.

    This is valid for byte-level BPE, whose tokens never cross a ``_word_starts`` boundary.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether a tokenizer is plain byte-level BPE, with one token character per byte."""
        model = config["model"]
        return (
            _BYTE_LEVEL.items() <= (config.get("pre_tokenizer") or {}).items()
            and not config.get("normalizer")
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(character in model["vocab"] for character in ByteLevel.alphabet())
            and all(
                _PLAIN_ADDED_TOKEN.fullmatch(token["content"])
                and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = _from_binary_array(texts)
        is_boundary = _word_starts(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = _from_binary_array(
            self._recalled(_to_binary_array(content, word_offsets))
        )
        end_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]
        return ids.view(TOKEN), end_offsets // TOKEN.itemsize

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only the distinct words not in the cache."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = self._ids
        if len(dict_encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._encoded(dict_encoded.dictionary[num_cached:])]
            )
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if dict_encoded.dictionary.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching words that BPE cannot merge to reduce per-call overhead."""
        content, offsets = _from_binary_array(words)
        is_batch_boundary = ~_word_starts(content)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(
            _to_binary_array(content, offsets[is_batch_boundary]).cast(
                pa.large_string()
            )
        )
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return _to_binary_array(
            ids, np.searchsorted(token_offsets, offsets) * TOKEN.itemsize
        )


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text where byte-level BPE always splits.

    The mask covers offsets 0 to ``len(content)``. Splits occur before a space or newline that
    follows a visible character, and before a period or comma that follows a letter.
    """
    # Match the last byte of printable ASCII and of U+00C0 to U+07FF, none of which is whitespace.
    is_visible = (content > 0x20) & (content < 0x7F)
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_letter = (content >= ord("a")) & (content <= ord("z"))
    is_space = (content == ord(" ")) | (content == ord("\n"))
    is_punctuation = (content == ord(".")) | (content == ord(","))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    """Return this worker's encoder, which is cached across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        _WordEncoder if _WordEncoder.suits(json.loads(definition)) else _TextEncoder
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return encoder_cls(tokenizer)
