"""Queries that run each operator on a full table with its production settings.

The data directory contains ``documents``, ``pages`` and ``embeddings``, each as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.columns import word_count
from chronoledger.llm.language import fit_languages, identify_languages
from chronoledger.llm.main_text import extract_main_text
from chronoledger.llm.mixing import assign_round_robin_weights, plan_mix
from chronoledger.llm.near_duplicates import near_duplicate_classes
from chronoledger.llm.packing import pack
from chronoledger.llm.quality import evaluate_quality
from chronoledger.llm.sharding import write_shards
from chronoledger.llm.tokenizing import token_pieces, tokenizer_file
from chronoledger.llm.top_k import quantize, top_k
from chronoledger.llm.url_filter import SiteRule, classify_urls
from chronoledger.llm.warc import read_archive, write_archive
from chronoledger.sources.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
TOKENIZER = "byte_bpe_50k.json"
WINDOW = 2048
END_ID = 1
SHARD_BYTES = 16 << 20
VECTOR_SCALE = 64
QUERY_SPACING = 20
NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    hit_columns = ("strict_hits", "soft_hits", "soft_weight")
    return classified.select("page_id", "host", "path", "rule", "verdict", *hit_columns)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum in place of token ids."""
    pieces = token_pieces(docs, tokenizer_file(TOKENIZER), WINDOW, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), WINDOW
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, filter results and fraction of text removed."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "lost_share"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, and return the shard that each is read back from."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(docs, f"{scratch_folder(spark)}/shards", SHARD_BYTES)
    return sharded.select(
        "doc_id", "shard_id", "depth", "n_bytes", "shard_bytes", "oversized"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata."""
    path = f"{scratch_folder(spark)}/archive"
    write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize all embeddings to integers and find the top-k neighbours of every twentieth one."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = quantize(F.col("embedding"), VECTOR_SCALE)
    vectors = embeddings.select("vec_id", vector.alias("vector"))
    return top_k(
        vectors.where(F.col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


QUERIES = (
    source_mix,
    url_verdicts,
    packed_pieces,
    quality_verdicts,
    duplicate_classes,
    language_predictions,
    document_shards,
    archived_pages,
    page_articles,
    nearest_vectors,
)
