"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Buckets are never expanded into all pairs, but no match within a bucket is lost:

1. Identical texts are deduplicated into one node, and each node is hashed to one bucket per band.
2. A bucket's most central node is its pivot, and all buckets of a pivot form a star. Each member is
   verified against the pivot, which resolves a duplicate group of any size in linear time.
3. A node is labelled with the most central pivot that it matches. A star is unresolved if some
   member does not match the pivot and its members have more than one label.
4. Members of unresolved stars are pruned if they overlap too little with nodes of other labels to
   match them. This filters out the many texts that merely have a passage in common.
5. The remaining members of each star are compared exactly, in bounded-size tiles that each return a
   spanning forest. Only this step is quadratic, and it skips the two kinds of pair that dominate
   hot buckets: those within the star's main label, and those where both texts have too much unique
   content.
6. The clusters are the connected components of the label graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import valid_utf8
from chronoledger.llm.probminhash import band_buckets
from chronoledger.llm.shingles import Shingles, probability_jaccard, similarity_ceilings
from chronoledger.llm.workers import blocks, prepare_workers
from chronoledger.operators.components import connected_components
from chronoledger.operators.joins import skew_join
from chronoledger.sources.scratch import materialize

# Similarities are sums of many fractions, so allow this much rounding error at the threshold.
_FLOAT_TOLERANCE = 1e-9

# Star members are categorized by a two-bit mask.
_NUM_MEMBER_KINDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for similarity matching and candidate generation.

    With the default bands, the LSH false negative rate at the threshold is three in a million. Half
    a tile holds about ``texts_per_block`` texts or ``bytes_per_block`` bytes, whichever is less.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 5
    texts_per_block: int = 512
    bytes_per_block: int = 2 << 20

    @property
    def bar(self) -> float:
        """The similarity threshold, adjusted for floating-point error."""
        return self.threshold - _FLOAT_TOLERANCE


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each ``doc_id, text`` row to ``doc_id, class_id``, using its cluster's minimum id.

    Texts match if the probability Jaccard similarity of their lower-cased word shingles, weighted
    by count, meets the threshold. Clusters are the connected components of these matches. A text
    too short for a shingle matches only the same words, and all texts without words, including
    nulls, form one cluster. Rows are clustered by text alone, even if their ids are null or
    duplicated. Other columns are ignored, and empty input yields empty output.
    """
    doc_digests, representatives = _cluster_duplicates(docs, rule)
    return skew_join(doc_digests, representatives, ["digest"]).select(
        "doc_id", F.col("keeper.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``near_duplicate_classes`` cluster, choosing the minimum id."""
    _, representatives = _cluster_duplicates(docs, rule)
    retained_keys = representatives.where("digest = keeper.digest").select(
        "keeper.doc_id", "digest", "copied"
    )
    return _join_document_values(
        docs, F.struct("*").alias("doc"), retained_keys
    ).select("doc.*")


def _digest() -> Column:
    return F.unhex(F.sha2(valid_utf8("text"), 256))


def _join_document_values(
    docs: DataFrame, value: Column, lookup_keys: DataFrame
) -> DataFrame:
    """Join each ``doc_id, digest, copied`` row of ``lookup_keys`` to its document's ``value``.

    Only texts flagged as ``copied`` can have duplicate rows, so only those are deduplicated. Doing
    so after the join lets Spark split skewed join partitions. Both joins reuse the same shuffle.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", _digest().alias("digest")).alias("key"), value
    )
    lookup_keys = lookup_keys.withColumn("key", F.struct("doc_id", "digest"))
    unique_docs, duplicate_docs = (
        skew_join(
            keyed_docs, lookup_keys.where(predicate).hint("shuffle_hash"), ["key"]
        )
        for predicate in ("NOT copied", "copied")
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["key"]))


def _cluster_duplicates(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, digest`` per row and ``digest, copied, keeper`` per distinct text.

    ``copied`` flags exact duplicates, and ``keeper`` is the cluster's representative.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", valid_utf8("text").alias("text"))
    hashed_docs = materialize(
        docs.select("doc_id", _digest().alias("digest"), _lsh_buckets(rule))
    )
    has_duplicates = (F.count("*") > 1).alias("copied")
    nodes = materialize(
        hashed_docs.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.any_value("buckets").alias("buckets"),
            has_duplicates,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    stars = materialize(_build_candidate_stars(nodes))
    star_nodes = stars.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    candidates = nodes.drop("buckets").join(star_nodes, "node", "left_semi")
    texts = _join_document_values(docs, F.col("text"), materialize(candidates))
    texts = materialize(texts.select("node", "text"))

    members = materialize(_verify_pivot_links(stars, texts, rule))
    best_pivot = F.max_by("pivot", F.struct("reach", "pivot")).alias("label")
    labels = materialize(members.where("linked").groupBy("node").agg(best_pivot))
    members = _labelled(members, labels)
    pivot_edges = (
        members.where("linked").selectExpr("pivot AS node", "label AS a").distinct()
    )
    pivot_edges = (
        _labelled(pivot_edges, labels).selectExpr("a", "label AS b").where("a <> b")
    )
    tile_edges = _tile_links(
        _assign_tiles(_find_unresolved_members(members, texts, rule), rule), texts, rule
    )
    components = connected_components(pivot_edges.unionByName(tile_edges))

    clustered = skew_join(
        _labelled(nodes.drop("buckets"), labels),
        components.toDF("label", "class"),
        ["label"],
        "left",
    ).withColumn("class", F.coalesce("class", "label"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    representatives = clustered.groupBy("class").agg(F.min(sort_key).alias("keeper"))
    representatives = skew_join(clustered, representatives, ["class"]).select(
        "digest", "copied", "keeper"
    )
    return hashed_docs.drop("buckets"), materialize(representatives)


def _lsh_buckets(rule: SimilarityConfig) -> Column:
    """Build the ``buckets`` column, with one LSH bucket per band for each text."""

    @F.arrow_udf("array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        buckets = np.empty((len(texts), rule.bands), np.int64)
        for block in blocks(texts):
            shingles = Shingles.of(texts[block], rule.shingle_words)
            buckets[block] = band_buckets(shingles, rule.bands, rule.slots_per_band)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * rule.bands, buckets.ravel()
        )

    return compute_buckets("text").alias("buckets")


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its buckets, returning ``pivot, reach, node``.

    A node's ``reach`` is the total size of its buckets. The original in a duplicate group collides
    with more members than any copy does, so the node with the highest ``reach`` is the best pivot.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().where("count > 1")
    )
    collisions = materialize(node_buckets.join(bucket_sizes, "bucket"))
    centrality = collisions.groupBy("node").agg(F.sum("count").alias("reach"))
    pivots = (
        collisions.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", F.col("node").alias("pivot"))).alias("best"))
    )
    members = skew_join(collisions, pivots, ["bucket"]).select(
        "best.pivot", "best.reach", "node"
    )
    return members.where("node <> `pivot`").distinct()


def _verify_pivot_links(
    stars: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add each member's text size (``bytes``) and whether it matches its pivot (``linked``)."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = []
        for block in blocks(left, right):
            lhs, rhs = (
                Shingles.of(side[block], rule.shingle_words) for side in (left, right)
            )
            similarities = (
                probability_jaccard(lhs[i], rhs[i]) for i in range(len(lhs))
            )
            matches += [similarity >= rule.bar for similarity in similarities]
        return pa.array(matches, pa.bool_())

    pairs = skew_join(
        stars.join(texts, "node"), texts.toDF("pivot", "pivot_text"), ["pivot"]
    )
    return pairs.select(
        *stars.columns,
        F.octet_length("text").alias("bytes"),
        is_similar("text", "pivot_text").alias("linked"),
    )


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``label``, defaulting to its own id if it matches no pivot."""
    return rows.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _filter_unresolved_stars(members: DataFrame) -> DataFrame:
    is_unresolved = ~F.bool_and("linked") & (F.min("label") < F.max("label"))
    stars = (
        members.groupBy("pivot").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    return materialize(skew_join(members, stars, ["pivot"], "left_semi"))


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return members that may still match a node with another label, with their ``shared`` weight.

    ``shared`` is the total weight of a member's shingles that occur under multiple labels. It is an
    upper bound on cross-label similarity, so members below the threshold are pruned.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                shingles = Shingles.of(batch["text"][block], rule.shingle_words)
                rows = batch[block].select(["node", "label"]).take(shingles.owners())
                rows = rows.append_column("shingle", shingles.hashes.view(np.int64))
                yield rows.append_column("weight", shingles.weights)

    members = _filter_unresolved_stars(members)
    shingles = texts.join(
        members.select("node", "label").distinct(), "node"
    ).mapInArrow(explode_shingles, "node long, label long, shingle long, weight double")
    is_shared = (F.min("label") < F.max("label")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("shingle").agg(is_shared).where("crosses").select("shingle")
    )
    candidates = (
        shingles.join(materialize(shared_shingles), "shingle", "left_semi")
        .groupBy("node")
        .agg(F.sum("weight").alias("shared"))
        .where(F.col("shared") >= rule.bar)
    )
    return _filter_unresolved_stars(members.join(materialize(candidates), "node"))


def _assign_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``pivot, low, high, node, label`` for each member and tile (block pair) it is in.

    A member's ``kind`` is a bitmask: one bit for having its star's main label, and one for overlap
    so low that two such texts stay below the threshold (see ``similarity_ceilings``). Each kind is
    hash-partitioned into its own blocks, which are paired only if their kinds share no set bit.
    """
    load = F.greatest(
        F.col("bytes") / rule.bytes_per_block, F.lit(1 / rule.texts_per_block)
    )
    main_labels = (
        members.groupBy("pivot", "label")
        .agg(F.sum(load).alias("load"))
        .groupBy("pivot")
        .agg(F.max_by("label", F.struct("load", "label")).alias("main"))
    )
    has_main_label = F.col("label") == F.col("main")
    has_low_overlap = 1 / (2 / F.col("shared") - 1) < rule.bar
    kind = 2 * has_main_label.cast("int") + has_low_overlap.cast("int")
    members = materialize(
        skew_join(members, main_labels, ["pivot"]).withColumn("kind", kind)
    )

    loads = (
        F.sum(F.when(F.col("kind") == kind, load).otherwise(0))
        for kind in range(_NUM_MEMBER_KINDS)
    )
    block_counts = members.groupBy("pivot").agg(
        F.array(*map(F.ceil, loads)).alias("blocks")
    )
    return (
        skew_join(members, materialize(block_counts), ["pivot"])
        .selectExpr("*", "posexplode(blocks) AS (their_kind, theirs)")
        .where("theirs > 0 AND kind & their_kind = 0")
        .selectExpr(
            "*",
            f"pmod(xxhash64(node), blocks[kind]) * {_NUM_MEMBER_KINDS} + kind AS own",
            f"explode(sequence(their_kind, theirs * {_NUM_MEMBER_KINDS} - 1, {_NUM_MEMBER_KINDS}L)) AS other",
        )
        .where("own <> other")
        .selectExpr(
            "`pivot`",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "node",
            "label",
        )
    )


def _tile_links(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return edges ``a, b`` between labels that connect all matching texts within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), rule.shingle_words)
        edges = np.array(
            _spanning_links(shingles, tile["label"].to_numpy(), rule.bar), np.int64
        )
        return pa.table(list(edges.reshape(-1, 2).T), names=["a", "b"])

    tile_texts = skew_join(tiles, texts, ["node"])
    return tile_texts.groupBy("pivot", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )


def _spanning_links(
    shingles: Shingles, labels: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return a spanning forest of label pairs connecting all texts that meet the threshold."""
    candidate_mask = np.triu(similarity_ceilings(shingles) >= threshold, 1)
    labels, edges = labels.copy(), []
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        for j in np.flatnonzero(candidate_mask[i] & (labels != labels[i])):
            label_i, label_j = labels[i], labels[j]
            if (
                label_i != label_j
                and probability_jaccard(shingles[i], shingles[j]) >= threshold
            ):
                edges.append((label_i, label_j))
                labels[labels == label_j] = label_i
    return edges
