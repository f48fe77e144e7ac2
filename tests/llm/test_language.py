"""Test language identification on held-out texts and rejection of out-of-distribution texts."""

import numpy as np
import pytest

from chronoledger.llm import language
from chronoledger.llm.language import fit_languages, identify_languages, ngram_counts
from tests.llm.support import make_documents, prose, table, with_conflicting_columns
from tests.support.comparing import values

LABELLED_SCHEMA = "text string, lang string"

# The synthetic language "twofold" is written in two scripts.
LABELS = {"north": "plain", "south": "twofold", "east": "twofold"}
TRAINING_ROWS = [
    (prose(n, 60, style), label) for style, label in LABELS.items() for n in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "plain"), ("1234", "digits"), (prose(0, 60, "west"), None)]
    return fit_languages(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_case_rows),
        texts_per_language=100,
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    cases = [(style, count) for style in LABELS for count in (3, 10, 60, 50_000)]
    docs = make_documents(
        spark, [prose("new", count, style).upper() for style, count in cases]
    )
    predictions = identify_languages(docs, model)
    assert values(
        predictions, "doc_id", "lang_pred", "rejected", "score BETWEEN 0.2 AND 1"
    ) == [(n, LABELS[style], False, True) for n, (style, _) in enumerate(cases)]


def test_per_script_centroids_are_closer_than_single_centroid(spark, model):
    assert set(model.languages) == {"plain", "twofold"}
    baseline = fit_languages(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS), 100, centroids_per_language=1
    )
    for text in (prose("new", 500, style) for style in ("south", "east")):
        assert 1 - model.judge(text, 0.5)[1] < (1 - baseline.judge(text, 0.5)[1]) / 2


def test_unknown_language_is_rejected_but_still_gets_prediction(model):
    predicted_lang, _, rejected = model.judge(prose("new", 60, "west"), 0.5)
    assert rejected and predicted_lang in model.languages


def test_texts_without_letters_are_undetermined_regardless_of_other_columns(
    spark, model
):
    docs = make_documents(spark, [None, "", "12 + 3½ 😀_", "12 + 3½ 😀_"])
    predictions = identify_languages(
        with_conflicting_columns(docs, "SCORE", "fields", "lang"), model
    )
    actual = values(predictions, "lang_pred", "score", "rejected", "lang")
    assert actual == [("und", 0, True, "mine")] * 4


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    duplicated_df = with_conflicting_columns(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 30),
        "draw",
    )
    samples = [
        values(language._sample_per_language(df, 25, 10), "lang", "text")
        for df in (table(spark, LABELLED_SCHEMA, TRAINING_ROWS), duplicated_df)
    ]
    assert samples[0] == samples[1]
    assert len(set(samples[0])) == 50


def test_learns_language_when_most_rows_are_duplicates_or_have_no_letters(spark):
    duplicate_rows = [(prose(n, 30, "south"), "copied") for n in range(5)] * 4000
    mostly_numeric_rows = [
        (prose(n, 30, "west") if n < 5 else str(n), "buried") for n in range(20_000)
    ]
    model = fit_languages(
        table(spark, LABELLED_SCHEMA, duplicate_rows + mostly_numeric_rows),
        texts_per_language=30,
    )
    for style, label in {"south": "copied", "west": "buried"}.items():
        predicted_lang, _, rejected = model.judge(prose("new", 30, style), 0.5)
        assert (predicted_lang, rejected) == (label, False)


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    expected = ngram_counts(prose(0))
    monkeypatch.setattr(language, "BLOCK_BYTES", 7)
    assert np.array_equal(ngram_counts(prose(0)), expected)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    assert values(
        identify_languages(make_documents(spark, ["word"]), model), "lang_pred"
    ) == ["und"]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="room for"):
        fit_languages(spark.range(300).selectExpr("'a' AS text", "string(id) AS lang"))
