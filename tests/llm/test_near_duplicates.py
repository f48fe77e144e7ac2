"""Tests that signatures estimate similarity and clusters match a brute-force comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoledger.llm import near_duplicates
from chronoledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from chronoledger.llm.probminhash import compute_signatures
from chronoledger.llm.shingles import Shingles, probability_jaccard, similarity_ceilings
from tests.llm.support import (
    make_documents,
    prose,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support.comparing import values

SMALL_VOCAB_TEXTS = st.lists(
    st.sampled_from(["a", "A", "b", "c", " "]), max_size=25
).map(" ".join)


def count_shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    )


def reference_probability_jaccard(x, y):
    weights = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count_i
        / sum(count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in weights.items())
        for (xi, yi), count_i in weights.items()
        if xi and yi
    )


def brute_force_clusters(texts):
    labels, shingles = list(range(len(texts))), [count_shingles(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] == labels[b] or shingles[a].keys().isdisjoint(shingles[b]):
            continue
        if reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(words, rng, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


@settings(deadline=None)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS, st.integers(1, 3))
def test_probability_jaccard_matches_reference_and_respects_upper_bound(
    first, second, width
):
    shingles = Shingles.of(pa.array(["skipped", first, second])[1:], width)
    expected = reference_probability_jaccard(
        count_shingles(first, width), count_shingles(second, width)
    )
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    assert similarity_ceilings(shingles)[0, 1] >= expected - 1e-12


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a b c", "a a d"),
        (prose(1, 900), prose(1, 600)),
    ],
)
def test_signature_match_rate_approximates_similarity(texts):
    first, second = compute_signatures(Shingles.of(pa.array(texts), 1), 8192)
    expected = reference_probability_jaccard(
        *(count_shingles(text, 1) for text in texts)
    )
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_block():
    texts = [prose(n, count) for n, count in enumerate((1, 7, 60, 3000))]
    block_signatures = compute_signatures(Shingles.of(pa.array(texts), 5), 160)
    for text, signature in zip(texts, block_signatures):
        assert (
            compute_signatures(Shingles.of(pa.array([text]), 5), 160)[0] == signature
        ).all()


def test_clusters_match_brute_force_when_candidate_groups_span_many_tiles(
    spark_at_scale,
):
    rng = Random(0)
    passage = random_words("passage", 70)
    all_variants = []
    for seed, size in enumerate((70, 12, 3, 2)):
        variants = [random_words(seed, 100)]
        for _ in range(size):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(4))
            )
        all_variants += variants
    overlapping = [passage + random_words(f"own {n}", 30) for n in range(40)]
    threshold_cases = [random_words("edge", count) for count in (104, 84, 67)]
    edited_copies = [apply_random_edits(text, rng, 1) for text in overlapping[:8]]
    texts = [
        " ".join(text)
        for text in all_variants + overlapping + edited_copies + threshold_cases
    ]
    texts += [
        None,
        "",
        " ",
        "Two words",
        "two\nWORDS",
        "two other",
        "x " * 50,
        "x " * 70,
    ]
    rng.shuffle(texts)

    config = SimilarityConfig(texts_per_block=8)
    result = near_duplicate_classes(make_documents(spark_at_scale, texts), config)
    assert values(result, "doc_id", "class_id") == list(
        enumerate(brute_force_clusters(texts))
    )


def test_frequent_duplicates_passages_and_templates_skip_tiled_comparison(
    spark, monkeypatch
):
    rng = Random(1)
    original = random_words("hot", 100)
    texts = [" ".join(apply_random_edits(original, rng, 2)) for _ in range(500)] + [
        " ".join(original)
    ] * 500
    for overlap in (75, 87):
        passage = random_words(f"passage {overlap}", overlap)
        texts += [
            " ".join(passage + [f"own{overlap}.{n}"] * (100 - overlap))
            for n in range(300)
        ]
    original_tile_links = near_duplicates._tile_links
    tile_row_counts = []

    def spy_tile_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    class_ids = values(near_duplicate_classes(make_documents(spark, texts)), "class_id")
    assert class_ids == [0] * 1000 + list(range(1000, 1600))
    assert tile_row_counts == [0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    long_text = prose(0, 200_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} More."),
        (7, prose(1)),
        (7, prose(1)),
        (7, prose(2)),
    ]
    rows += [(None, prose(2)), (None, prose(3)), (8, None), (9, "")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "digest", "kept", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(values(deduplicated, "doc_id", "text")) == Counter(
        rows[n] for n in (1, 2, 4, 6, 7)
    )


def test_hot_key_uses_skew_join_and_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    docs = session.range(30_000, numPartitions=4).selectExpr(
        "IF(id < 50, id, NULL) AS doc_id",
        "concat('text ', least(id, 50)) AS text",
        "id AS _spread",
    )
    deduplicated = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*range(50), None]
    )
    plan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("skew=true") == 2 and "ReusedExchange" in plan


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []
