"""End-to-end tests that each pipeline stage's output propagates to the next stage."""

from collections import Counter

import pytest

import corpus_pipeline
from chronoledger.sources.scratch import materialize
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support.comparing import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

STYLES = ("north", "south")
CLEAN_DOCS = [
    (n, prose(n, 100, STYLES[n % 2]), STYLES[n % 2], ("a", "b", None)[n % 3], None)
    for n in range(90)
]
UNKNOWN_LANGUAGE_DOCS = [
    (100, None, "north", "a", 0),
    (101, prose(0, 100, "east"), None, "a", 0),
]
LOW_QUALITY_DOCS = [
    (110, prose(110).replace(" ", " | "), "north", "a", 0),
    (111, "Kaki to.", "north", "a", 0),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (120, *CLEAN_DOCS[1][1:]),
    (121, f"{CLEAN_DOCS[2][1]} Kaki.", *CLEAN_DOCS[2][2:]),
]
DOC_WITH_BOILERPLATE = (130, f"Read more\n{prose(130, 3000)}", None, "b", 0)


@pytest.fixture(scope="module")
def after(spark):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            *CLEAN_DOCS,
            *UNKNOWN_LANGUAGE_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            DOC_WITH_BOILERPLATE,
        ],
    )
    docs = with_conflicting_columns(docs, "size", "kept", "rejected")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, "unused"))
    return stage_outputs


def test_intermediate_stages_return_document_schema(after):
    for df in list(after.values())[:-1]:
        assert ", ".join(map(" ".join, df.dtypes)) == DOCUMENT_SCHEMA.replace(
            "long", "bigint"
        )


@pytest.mark.parametrize(
    ("stage", "others"),
    [
        ("language_id", LOW_QUALITY_DOCS + DUPLICATE_DOCS),
        ("quality_rules", DUPLICATE_DOCS),
        ("near_dedup", []),
    ],
)
def test_each_filter_drops_only_targeted_documents(after, stage, others):
    assert values(after[stage], "doc_id") == sorted(
        row[0] for row in (*CLEAN_DOCS, DOC_WITH_BOILERPLATE, *others)
    )


def test_texts_are_relabelled_and_cleaned(after):
    expected = [row[:3] for row in CLEAN_DOCS] + [(130, prose(130, 3000), "north")]
    assert values(after["near_dedup"], "doc_id", "text", "lang") == expected
    assert after["mixing"].where("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_mix_matches_source_weights_and_all_documents_are_packed(after):
    word_counts = Counter()
    mixed_rows = after["mixing"].collect()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"a": 7500, "b": 3000, None: 1500}
    first_chunks = after["packing"].where("start = 0")
    assert values(first_chunks, "doc_id") == sorted(row.doc_id for row in mixed_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
