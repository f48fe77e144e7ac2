"""Nearest-centroid language identification using TF-IDF character n-gram vectors.

Each language has several centroids, fitted with spherical k-means, to cover dissimilar scripts or
registers. A text that is too far from its nearest centroid is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.llm.columns import valid_utf8, with_fields
from chronoledger.llm.workers import BLOCK_BYTES, iter_texts, prepare_workers
from chronoledger.sources.scratch import materialize

UNDETERMINED = "und"

# N-grams of one to three characters are hashed into 2 ** FEATURE_BITS features.
MAX_NGRAM = 3
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS

# Limits the broadcast model to 128 MiB of centroids.
MAX_CENTROIDS = 1024

MIN_TEXTS_PER_CENTROID = 20
MAX_KMEANS_PASSES = 25

_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_COUNTS_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, one per column, each with its language and cluster medians."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical_cosine: list[float]
    typical_features: list[float]

    def judge(self, text: str, tolerance: float) -> tuple[str, float, bool]:
        """Return the nearest language, the cosine similarity, and whether it is too low."""
        features, counts = ngram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _unit_tf_idf(features, counts, self.idf) @ self.centroids[features]
        nearest = int(cosines.argmax())
        # Similarity scales roughly with the square root of the text's centroid n-gram coverage.
        coverage = min(1.0, len(features) / self.typical_features[nearest])
        expected = self.typical_cosine[nearest] * coverage**0.5
        cosine = min(1.0, float(cosines[nearest]))
        return self.languages[nearest], cosine, cosine < tolerance * expected


def fit_languages(
    labelled: DataFrame, texts_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, without truncating any text.

    Document frequencies use all labelled rows. Centroids use up to ``texts_per_language`` distinct
    texts with the lowest hashes, so row order and duplicates do not affect the sample. Rows with
    no label or no letters contribute no n-grams; if there are no other rows, the model has no
    languages.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL").select(
        "lang", valid_utf8("text").alias("text")
    )
    sample = _sample_per_language(
        labelled, texts_per_language, MAX_CENTROIDS // centroids_per_language
    )
    count_ngrams = F.arrow_udf(_ngram_lists, "features array<int>, counts array<long>")
    featurized = with_fields(sample, count_ngrams("text"))
    vectors = materialize(featurized.drop("text").where("size(features) > 0"))
    idf = _compute_idf(labelled.select("text"))

    def fit_group(texts: pa.Table) -> pa.Table:
        return _fit_centroids(texts.sort_by("draw"), idf, centroids_per_language)

    schema = "lang string, centroid array<float>, cosine double, features double"
    clusters = vectors.groupBy("lang").applyInArrow(fit_group, schema).toArrow()
    clusters = clusters.sort_by([("lang", "ascending"), ("cosine", "descending")])
    centroids = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    columns = (clusters[name].to_pylist() for name in ("lang", "cosine", "features"))
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), *columns)


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add ``lang_pred, score, rejected``, using only each row's full ``text``.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by language name.
    A text is rejected if its score is below ``tolerance`` times the expected score for a cluster
    member of that length; the nearest language is still reported. Null texts and texts without
    letters are rejected as ``und`` with score 0, as is every text if the model has no languages.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.judge(text, tolerance) for text in iter_texts(texts)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return with_fields(docs, predict(valid_utf8("text")))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram feature indices and counts, treating non-letters as spaces."""
    counts = np.zeros(FEATURES, np.int64)
    for features in _ngram_features(f" {text.lower()}" + " " * MAX_NGRAM):
        np.add.at(counts, features, 1)
    features = np.flatnonzero(counts > 0)
    return features.astype(np.int32), counts[features]


def _ngram_features(padded_text: str) -> Iterator[np.ndarray]:
    """Yield feature indices of n-grams containing a letter, one array per block and n-gram size."""
    for start in range(0, len(padded_text) - MAX_NGRAM, BLOCK_BYTES):
        block = padded_text[start : start + BLOCK_BYTES + MAX_NGRAM]
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        code_points = code_points * _is_letter()[code_points]
        hashes = np.zeros(len(code_points) - MAX_NGRAM, np.uint32)
        letter_bits = np.zeros_like(hashes)
        for offset in range(MAX_NGRAM):
            shifted = code_points[offset : offset + len(hashes)]
            hashes = ((hashes >> 15) ^ hashes ^ (shifted + 1)) * _MULTIPLIER
            letter_bits |= shifted
            yield (hashes >> (32 - FEATURE_BITS))[letter_bits > 0]


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter(
        (chr(code_point).isalpha() for code_point in range(sys.maxunicode + 1)), bool
    )


def _ngram_lists(texts: pa.Array) -> pa.Array:
    return pa.array(
        [ngram_counts(text) for text in iter_texts(texts)], _NGRAM_COUNTS_TYPE
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency, pre-aggregating per task."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                doc_counts[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_documents, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    doc_frequency = np.zeros(FEATURES)
    for feature, total in totals.collect():
        doc_frequency[feature] = total
    return (1 + np.log((1 + texts.count()) / (1 + doc_frequency))).astype(np.float32)


def _unit_tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _sample_per_language(
    labelled: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language as ``lang, text, draw``.

    Texts without letters are excluded.
    """
    hashed = labelled.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    # Duplicates share a hash, so counting rows would undersample languages with many duplicates.
    distinct_counts = materialize(
        hashed.groupBy("lang").agg(F.approx_count_distinct("draw").alias("count"))
    )
    if distinct_counts.count() > max_languages:
        raise ValueError(
            f"The model has room for {max_languages} languages, and there are more"
        )
    # Prefilter to about twice the sample size to keep the shuffle small.
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= 2 * size / F.col("count")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        hashed.join(F.broadcast(distinct_counts), "lang")
        .where(is_candidate)
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .select("lang", "text", "draw")
    )


def _fit_centroids(texts: pa.Table, idf: np.ndarray, max_clusters: int) -> pa.Table:
    """Fit one language's centroids, with each cluster's median similarity and feature count."""
    features = [row.values.to_numpy() for row in texts["features"]]
    active_features = np.unique(np.concatenate(features))
    vectors = np.zeros((len(features), len(active_features)), np.float32)
    for vector, indices, counts in zip(vectors, features, texts["counts"]):
        vector[np.searchsorted(active_features, indices)] = _unit_tf_idf(
            indices, counts.values.to_numpy(), idf
        )

    centres = _spherical_kmeans(vectors, max_clusters)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    feature_counts = np.array([len(indices) for indices in features])
    cluster_ids = np.unique(nearest)
    centroids = np.zeros((len(cluster_ids), FEATURES), np.float32)
    centroids[:, active_features] = centres[cluster_ids]
    return pa.table(
        {
            "lang": texts["lang"][: len(cluster_ids)],
            "centroid": list(centroids),
            "cosine": [float(np.median(cosines[nearest == i, i])) for i in cluster_ids],
            "features": [
                float(np.median(feature_counts[nearest == i])) for i in cluster_ids
            ],
        }
    )


def _spherical_kmeans(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit unit-length centroids to randomly ordered unit vectors, dropping undersized clusters."""
    centres = vectors[
        : max(1, min(max_clusters, len(vectors) // MIN_TEXTS_PER_CENTROID))
    ]
    for _ in range(MAX_KMEANS_PASSES):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sizes = np.bincount(nearest)
        cluster_ids = np.flatnonzero(sizes >= min(MIN_TEXTS_PER_CENTROID, sizes.max()))
        sums = (nearest == cluster_ids[:, None]).astype(np.float32) @ vectors
        centres, previous_centres = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres
