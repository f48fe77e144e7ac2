"""Cluster accounts into households by any email, phone number or savings account ever shared."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import ACCOUNTS, PAYLOADS
from chronoledger.functions.expressions import exprs
from chronoledger.operators.components import connected_components
from chronoledger.operators.joins import skew_join
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_log

# SQL templates that normalise each identifier field before matching.
_NORMALISATION_EXPRS = {
    "email": f"translate(trim({{}}), '{ascii_uppercase}', '{ascii_lowercase}')",
    "phone_number": "regexp_replace({}, '[^0-9]', '')",
    "savings_account_id": "{}",
}


def build_shared_identifier_edges(account_log: ChangeLog) -> DataFrame:
    """Build edges ``a, b`` that connect accounts sharing an identifier.

    Each account is linked only to the smallest account id with the same identifier, so the edge
    count never exceeds the number of account-identifier pairs, however many accounts share one.
    """
    identifier_exprs = ", ".join(
        f"'{field}:' || nullif({template.format(account_log.given(payload, field))}, '')"
        for field, template in _NORMALISATION_EXPRS.items()
        for payload in PAYLOADS
    )
    identifiers_df = account_log.events.selectExpr(
        "id AS a", f"explode(array({identifier_exprs})) AS mark"
    ).where("mark IS NOT NULL")
    shared_df = (
        identifiers_df.groupBy("mark")
        .agg(*exprs("min(a) AS b", "max(a) AS last"))
        .where("b <> last")
    )
    return (
        skew_join(identifiers_df, shared_df, ["mark"])
        .where("a <> b")
        .selectExpr("a", "b")
        .distinct()
    )


def assign_households(account_log: ChangeLog) -> DataFrame:
    """Return each account with its household's id (the smallest member id) and size."""
    members_df = materialize(
        connected_components(
            build_shared_identifier_edges(account_log)
        ).withColumnRenamed("node", "id")
    )
    clusters_df = members_df.groupBy("component").agg(
        *exprs("min(id) AS cluster_id", "count(*) AS cluster_size")
    )
    assignments_df = skew_join(members_df, clusters_df, ["component"])
    return account_log.ids.join(assignments_df, "id", "left").selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def related_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively connected by shared identifiers into households."""
    return assign_households(read_log(spark, data_dir, ACCOUNTS))
