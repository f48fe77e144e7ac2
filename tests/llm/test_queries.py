"""Tests of query results on the sample tables against reference SQL, labels or invariants."""

import os
import re
import zlib
from html import unescape

import pyarrow.parquet as pq
import pytest

from chronoledger.concurrency import in_parallel
from chronoledger.definitions import get_definition_sql
from chronoledger.llm.__main__ import main
from chronoledger.llm.queries import QUERIES, WINDOW
from tests.llm.support import with_conflicting_columns
from tests.support.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    tables = in_parallel(
        spark, lambda query: query(spark, sample_dir).toArrow(), QUERIES
    )
    return {query.__name__: result for query, result in zip(QUERIES, tables)}


@pytest.fixture(scope="module")
def beside(results, sample_dir):
    """Return a function that joins a query result to an input table on that table's first column."""

    def join_with_input(query_name, table_name):
        input_df = pq.read_table(
            os.path.join(sample_dir, f"{table_name}.parquet")
        ).to_pandas()
        df = input_df.merge(
            results[query_name].to_pandas(),
            on=input_df.columns[0],
            suffixes=("_in", ""),
        )
        assert df[input_df.columns[0]].nunique() == len(input_df)
        return df

    return join_with_input


@pytest.mark.parametrize("name", ["archived_pages", "nearest_vectors"])
def test_query_matches_reference_sql(results, sample_dir, name):
    assert_same_rows(results[name], run_sql(get_definition_sql(name), sample_dir))


def test_text_statistics_match_reference_sql(results, sample_dir):
    expected = run_sql(get_definition_sql("text_statistics"), sample_dir)
    assert_same_rows(
        results["quality_verdicts"].select(expected.column_names), expected
    )


def test_site_rules_match_reference_sql(results, sample_dir):
    expected = run_sql(get_definition_sql("url_rulings"), sample_dir)
    assert_same_rows(
        results["url_verdicts"].select(expected.column_names).drop_null(), expected
    )


def test_each_source_meets_its_target(beside):
    df = beside("source_mix", "documents")
    sources = df.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(df.text.str.split().str.len().sum())
    assert (df.taken <= 3 * df["size"]).all()


def test_sequences_have_little_padding(beside):
    token_counts = (
        beside("packed_pieces", "documents").groupby("sequence_id").length.sum()
    )
    assert 0.97 * WINDOW < token_counts.mean() <= token_counts.max() == WINDOW


def test_line_rules_agree_with_quality_labels(beside):
    df = beside("quality_verdicts", "labels").query("not base_failed")
    assert (df.kept == (df.quality == 1)).mean() > 0.95


def test_identical_texts_share_cluster_labelled_by_min_doc_id(beside):
    df = beside("duplicate_classes", "documents")
    assert df.groupby("text").class_id.nunique().max() == 1
    assert (df.groupby("class_id").doc_id.transform("min") == df.class_id).all()


def test_language_predictions_are_accurate_on_held_out_documents(beside):
    df = beside("language_predictions", "documents")
    assert list(df.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in df.doc_id
    ]
    assert (df.lang == df.lang_pred)[df.held_out].mean() > 0.95
    assert df.rejected.mean() < 0.03


def test_shard_size_equals_sum_of_document_sizes(beside):
    df = beside("document_shards", "documents")
    assert (df.groupby("shard_id").n_bytes.transform("sum") == df.shard_bytes).all()


def test_extracted_text_matches_article_element(beside):
    for page in beside("page_articles", "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_cli_writes_query_result(spark, results, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "out")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), results["url_verdicts"])


def test_queries_handle_nulls_invalid_utf8_and_extra_columns(spark, tmp_path):
    # The first text is intentionally invalid UTF-8.
    raw_df = spark.sql(
        "VALUES (0L, string(X'61FF20E282')), (20L, NULL), (NULL, 'b') AS t(id, raw)"
    )
    extra_columns = "size count rank score kept host path depth shard_id held_out vector digest".split()
    tables = {
        "documents": [
            "id AS doc_id",
            "raw AS text",
            "left(raw, 1) AS lang",
            "raw AS source",
        ],
        "pages": ["id AS page_id", "raw AS url", "raw AS html", "1 AS text"],
        "embeddings": ["id AS vec_id", "array(float(1)) AS embedding"],
    }
    for name, columns in tables.items():
        input_df = with_conflicting_columns(raw_df.selectExpr(*columns), *extra_columns)
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    row_counts = in_parallel(
        spark, lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES
    )
    assert row_counts == [3] * 9 + [2]
