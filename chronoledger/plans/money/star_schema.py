"""Star schema with SCD Type 2 dimensions and a transaction fact table.

A dimension row's surrogate key is the sequence number of the event that created that version. It
is unique within the dimension, deterministic across runs, and assigned without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import ACCOUNTS, DOMAINS, PRODUCTS, Domain
from chronoledger.functions.expressions import exprs, only_if, quoted, struct_of
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.joins import overlap_join, skew_join
from chronoledger.operators.replay import replay, validity
from chronoledger.operators.running import following, latest
from chronoledger.sources.scratch import materialize, scratch_scope
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.sources.tables import read_logs

FACT_TABLE = "fact_transactions"


def dimension_table_name(domain: Domain) -> str:
    """Return the name of a domain's dimension table."""
    return f"dim_{domain.prefix}"


def surrogate_key_name(domain: Domain) -> str:
    """Return the surrogate key column name shared by a domain's dimension and the fact table."""
    return f"{domain.prefix}_key"


def _dimension_attributes(log: ChangeLog) -> list[str]:
    return [name for name in log.fields if name != log.domain.measure]


def _assign_surrogate_keys(log: ChangeLog) -> DataFrame:
    """Return events that start a dimension version or change the measure, with surrogate keys.

    Each event gets the key of the version in effect after it is applied.
    """
    attributes = _dimension_attributes(log)
    key = surrogate_key_name(log.domain)
    measure = log.domain.measure
    old_attributes = struct_of({name: f"old.{quoted(name)}" for name in attributes})
    new_version_seq = only_if(
        f"old IS NULL OR {old_attributes} <> {struct_of(attributes)}", "seq"
    )
    states = log.slices.scan(
        replay(log, compare=log.fields, ends=False), {key: latest(new_version_seq)}
    )
    amount_expr = f"{measure} - old.{measure}" if measure else "0L"
    keyed_events = states.selectExpr(
        key, "id", "ts", "seq", *map(quoted, attributes), f"{amount_expr} AS _amount"
    )
    return materialize(keyed_events.where(f"{key} = seq OR _amount <> 0"))


def _build_dimension(log: ChangeLog, events: DataFrame) -> DataFrame:
    key = surrogate_key_name(log.domain)
    versions = log.slices.scan(
        events.where(f"{key} = seq"), {"next_ts": following("ts")}
    )
    return versions.selectExpr(
        key,
        "id",
        "ts",
        "next_ts",
        *validity(),
        *map(quoted, _dimension_attributes(log)),
    )


def _build_facts(
    product: Domain, events: DataFrame, account_dim: DataFrame
) -> DataFrame:
    """Build a product's transaction facts with a point-in-time lookup of the account key.

    If several accounts were linked to the product at transaction time, use the lowest ``id``.
    """
    account_key = surrogate_key_name(ACCOUNTS)
    transactions = events.where("_amount <> 0")
    links = account_dim.where(f"{product.key} <> ''").selectExpr(
        product.key, "id", account_key, "ts AS since", "next_ts AS until"
    )
    transaction_intervals = transactions.selectExpr(
        product.key, "seq", "ts AS since", "ts + 1 AS until"
    )
    account_lookup = (
        overlap_join(links, transaction_intervals, product.key)
        .groupBy("seq")
        .agg(*exprs(f"min_by({account_key}, id) AS {account_key}"))
    )
    facts = transactions.selectExpr(
        "seq", "ts", "_amount AS amount", surrogate_key_name(product)
    )
    return facts.join(account_lookup, "seq", "left")


def _check_referential_integrity(store_txn: StoreTransaction, domain: Domain) -> None:
    key = surrogate_key_name(domain)
    fact_keys = (
        store_txn.read(FACT_TABLE).where(f"{key} IS NOT NULL").select(key).distinct()
    )
    dim_key_counts = store_txn.read(dimension_table_name(domain)).groupBy(key).count()
    if (
        violation := fact_keys.join(dim_key_counts, key, "left")
        .where("NOT count <=> 1")
        .first()
    ):
        raise RuntimeError(
            f"{key} {violation[key]} finds {violation['count'] or 0} dimension rows"
        )


def write_star_schema(store_txn: StoreTransaction, logs: BankLogs) -> None:
    """Write the three dimensions and the fact table, then check referential integrity.

    Raise ``RuntimeError`` unless every non-null foreign key matches exactly one dimension row.
    """
    spark = store_txn.store.spark
    events = dict(zip(DOMAINS, in_parallel(spark, _assign_surrogate_keys, logs)))
    for log in logs:
        store_txn.replace(
            dimension_table_name(log.domain), _build_dimension(log, events[log.domain])
        )
    account_dim = store_txn.read(dimension_table_name(ACCOUNTS))
    store_txn.replace(
        FACT_TABLE,
        union_domains(
            {p.name: _build_facts(p, events[p], account_dim) for p in PRODUCTS}
        ),
    )
    in_parallel(
        spark, lambda domain: _check_referential_integrity(store_txn, domain), DOMAINS
    )


def star_schema_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return the fact table joined to its dimensions."""
    store = TableStore(spark, output_dir)
    with scratch_scope(), store.update() as store_txn:
        write_star_schema(store_txn, read_logs(spark, data_dir))

    def join_product_dimension(product: Domain) -> DataFrame:
        key = surrogate_key_name(product)
        product_dim = store.read(dimension_table_name(product)).select(
            key, "id", "status"
        )
        return skew_join(store.read(FACT_TABLE), product_dim, [key]).withColumnRenamed(
            key, "product_seq"
        )

    key = surrogate_key_name(ACCOUNTS)
    account_dim = store.read(dimension_table_name(ACCOUNTS)).select(
        key, "account_id", "address"
    )
    return skew_join(
        union_by_name(map(join_product_dimension, PRODUCTS)), account_dim, [key], "left"
    ).selectExpr(
        "domain",
        "seq",
        "id",
        "ts",
        "amount",
        "product_seq",
        "status",
        f"{key} AS account_seq",
        "account_id",
        "address",
    )
