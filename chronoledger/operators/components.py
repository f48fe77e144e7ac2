"""Connected components by randomized contraction.

Each iteration uses a new hash seed and merges every node into the node with the lowest hash among
itself and its neighbours. The graph shrinks by a constant factor on average, so even a long chain
needs only O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import exprs
from chronoledger.operators.joins import skew_join
from chronoledger.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one ``node, component`` row for each node in the undirected edge list ``a, b``.

    Each component is identified by an arbitrary member node.
    """
    merge_history = []
    edges_df = materialize(edges_df)
    for seed in count():
        merges_df = materialize(_choose_merge_targets(edges_df, seed))
        merge_history.append(merges_df)
        edges_df = materialize(_contract_edges(edges_df, merges_df))
        if edges_df.isEmpty():
            break
    labels_df = merge_history.pop()
    for merges_df in reversed(merge_history):
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS _final"
        )
        labels_df = skew_join(
            merges_df, final_labels_df, ["component"], "left"
        ).selectExpr("node", "coalesce(_final, component) AS component")
    return labels_df


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    target_expr = f"min_by(offer, xxhash64({seed}, offer)) AS component"
    return candidates_df.groupBy("node").agg(*exprs(target_expr))


def _contract_edges(edges_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        targets_df = merges_df.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        edges_df = skew_join(edges_df, targets_df, [endpoint])
    contracted_df = edges_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted_df.where("a <> b").distinct()
