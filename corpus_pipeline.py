"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return only the columns of
``documents``. Every stage processes texts without truncation, accepts nulls in any column, and
returns empty output for empty input. Duplicate rows are retained until ``near_dedup``, which
breaks ties by lowest ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.columns import word_count
from chronoledger.llm.language import fit_languages, identify_languages
from chronoledger.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix
from chronoledger.llm.near_duplicates import drop_near_duplicates
from chronoledger.llm.quality import evaluate_quality
from chronoledger.llm.queries import (
    SOURCE_WEIGHTS,
    build_packing_plan,
    read_corpus_table,
)
from chronoledger.sources.scratch import scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels, drop out-of-distribution texts and relabel the rest.

    Texts that are null or contain no letters are dropped. If no rows are labelled, all are dropped.
    """
    accepted_docs = identify_languages(docs, fit_languages(docs)).where("NOT rejected")
    return accepted_docs.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop texts that fail the quality rules.

    A text fails if it is null, short or repetitive, or if cleaning removes too much of it.
    """
    return _with_text(evaluate_quality(docs).where("kept"), F.col("clean_text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping each group's lowest ID."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights.

    Null is treated as its own source. Upsampled documents keep their original ID.
    """
    sized_docs = docs.withColumn("size", word_count("text"))
    mixed_docs = apply_mix(
        plan_mix(sized_docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )
    return _with_text(mixed_docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document chunk."""
    return build_packing_plan(docs)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_docs = docs.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    )
    return updated_docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_clean_text),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
