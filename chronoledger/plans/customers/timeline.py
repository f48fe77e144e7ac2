"""The complete denormalised customer history, and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import PRODUCTS, Domain
from chronoledger.functions.expressions import quoted, struct_of
from chronoledger.functions.times import SECOND, epoch_second
from chronoledger.operators.frames import union_by_name, with_text_bounds
from chronoledger.operators.joins import Intervals, skew_join
from chronoledger.operators.replay import replay, states_at, validity
from chronoledger.operators.running import following, latest, previous, upcoming
from chronoledger.operators.slices import Slices
from chronoledger.plans.customers.current import product_column_name
from chronoledger.plans.customers.links import summarize_key_holders
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_logs, read_table


def _get_account_changes(accounts: ChangeLog, fields: Sequence[str]) -> DataFrame:
    """Return each account's state at the end of every second in which it has an event.

    ``PREFIX_since`` is that second if the link to the product changed in it, and ``PREFIX_until``
    is the second of the next link change. Requires only one replay and one shuffle.
    """
    states = replay(accounts, fields).selectExpr(
        "*", f"{epoch_second('ts')} AS from_second"
    )
    last_in_second = states.where(
        f"{epoch_second('next_ts')} IS DISTINCT FROM from_second"
    )
    previous_keys = {
        f"{product.prefix}_was": previous(product.key) for product in PRODUCTS
    }
    link_starts = (
        f"IF({product.key} <=> {product.prefix}_was, NULL, from_second) AS {product.prefix}_since"
        for product in PRODUCTS
    )
    link_ends = {
        f"{product.prefix}_until": upcoming(f"{product.prefix}_since")
        for product in PRODUCTS
    }
    with_link_starts = accounts.slices.scan(last_in_second, previous_keys).selectExpr(
        "*", *link_starts
    )
    return accounts.slices.scan(with_link_starts, link_ends).selectExpr(
        "id",
        "from_second",
        f"{struct_of(fields)} AS new_account",
        *(f"{product.prefix}_since" for product in PRODUCTS),
        *link_ends,
    )


class _ProductRouter:
    """Joins one product's versions to the accounts linked to it while each version was valid."""

    def __init__(self, account_changes: DataFrame, log: ChangeLog):
        self._log, prefix = log, log.domain.prefix
        links = account_changes.where(f"{prefix}_since IS NOT NULL").selectExpr(
            "id",
            f"new_account.{log.domain.key} AS link_key",
            f"{prefix}_since AS since",
            f"{prefix}_until AS until",
        )
        resolved = skew_join(
            links.where("link_key <> ''"), summarize_key_holders(log), ["link_key"]
        )
        self._links = Intervals(
            resolved.select("id", "record_id", "since", "until"), "record_id"
        )

    def changes(self, fields: Sequence[str]) -> DataFrame:
        """Return each account's linked product states, with the second each takes effect."""
        state_column = f"new_{self._log.domain.prefix}"
        versions = replay(self._log, fields).selectExpr(
            "id AS record_id",
            f"{struct_of(['id', *fields])} AS {state_column}",
            f"{epoch_second('ts')} AS since",
            f"{epoch_second('next_ts')} AS until",
        )
        return self._links.overlapping(versions).selectExpr(
            "id", "since AS from_second", state_column
        )

    def sample(self, fraction: float) -> DataFrame:
        """Sample the account id and time of roughly ``fraction`` of the changes, without a replay."""
        second = epoch_second("ts")
        sampled_events = self._log.sample(fraction).selectExpr(
            "id AS record_id", f"{second} AS since", f"{second} + 1 AS until"
        )
        return self._links.overlapping(sampled_events).selectExpr(
            "id", "since AS from_second"
        )


def _union_with_source(sources: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr("*", f"{i} AS source") for i, df in enumerate(sources)
    )


def _linked_product_columns(product: Domain, fields: Sequence[str]) -> list[str]:
    """Build a product's column expressions, null unless its last state matches the account's key."""
    state_column = product.prefix
    is_linked = f"{state_column}.{product.key} = account.{product.key}"
    return [
        f"IF({is_linked}, {state_column}.{quoted(name)}, NULL) AS {quoted(product_column_name(product, name))}"
        for name in ("id", *fields)
        if name != product.key
    ]


def timeline_spans(logs: BankLogs, fields: Collection[str] | None = None) -> DataFrame:
    """Return one row per span in which an account and its linked products each have one version.

    A span is ``[from_second, to_second)`` in epoch seconds, and an account's last is open-ended. A
    product's columns are null while it is unlinked, unknown or not yet created. ``fields`` limits
    the state fields selected; the link keys are always included.

    Product versions are first joined to the accounts linked to them at the time. One ordered pass
    over each account's changes then forward-fills the account, card and savings states.
    """

    def select_fields(log: ChangeLog) -> list[str]:
        link_keys = [product.domain.key for product in logs.products]
        return [
            name
            for name in log.fields
            if fields is None or name in fields or name in link_keys
        ]

    def route_product_changes(log: ChangeLog) -> tuple[_ProductRouter, DataFrame]:
        router = _ProductRouter(account_changes, log)
        return router, router.changes(select_fields(log))

    def sample_changes(fraction: float) -> DataFrame:
        account_sample = account_changes.selectExpr("id", "from_second").sample(
            fraction, seed=0
        )
        return _union_with_source(
            [account_sample, *(router.sample(fraction) for router in routers)]
        )

    account_changes = materialize(
        _get_account_changes(logs.accounts, select_fields(logs.accounts))
    )
    routers, product_changes = zip(
        *in_parallel(account_changes.sparkSession, route_product_changes, logs.products)
    )
    changes = _union_with_source(
        [
            account_changes.selectExpr("id", "from_second", "new_account"),
            *product_changes,
        ]
    )
    event_count = sum(log.size for log in logs)
    slices = Slices.estimate(
        account_changes.sparkSession,
        event_count,
        sample_changes,
        ["id"],
        ["from_second", "source"],
    )
    window_columns = {
        log.domain.prefix: latest(f"new_{log.domain.prefix}") for log in logs
    }
    window_columns["to_second"] = following("from_second")
    filled = slices.scan(changes, window_columns)
    # Keep the last row in each second, as only it reflects all of that second's changes.
    return filled.where("to_second IS DISTINCT FROM from_second").selectExpr(
        "id",
        "from_second",
        "to_second",
        "account.*",
        *_linked_product_columns(logs.cards.domain, select_fields(logs.cards)),
        *_linked_product_columns(logs.savings.domain, select_fields(logs.savings)),
    )


def build_timeline(logs: BankLogs) -> DataFrame:
    """Return ``timeline_spans`` with all fields and the standard validity columns."""
    return timeline_spans(logs).selectExpr(
        "id",
        *validity(f"from_second * {SECOND}", f"to_second * {SECOND}"),
        "* EXCEPT (id, from_second, to_second)",
    )


def _lookup_state_as_of(
    requests: DataFrame, log: ChangeLog, key_expr: str, fields: Sequence[str]
) -> DataFrame:
    """Resolve each request's business key to a record and add its state as of the request time."""
    key_lookup = summarize_key_holders(log).selectExpr("link_key", "record_id AS id")
    keyed_requests = requests.selectExpr("*", f"{key_expr} AS link_key")
    resolved_requests = skew_join(keyed_requests, key_lookup, ["link_key"], "left")
    state_expr = struct_of({"id": "id", **{name: f"state.{name}" for name in fields}})
    return states_at(
        log, materialize(resolved_requests.drop("link_key")), fields
    ).selectExpr(
        *requests.columns,
        f"IF(state IS NULL, NULL, {state_expr}) AS {log.domain.prefix}",
    )


def resolve_as_of_requests(requests: DataFrame, logs: BankLogs) -> DataFrame:
    """Return the account, card and savings state for each ``request_id, account_id, as_of``.

    Versions start on whole seconds, so every event within the second of ``as_of`` is included.
    """
    results = requests.selectExpr(
        "request_id AS seq",
        "account_id",
        f"(unix_seconds(as_of) + 1) * {SECOND} - 1 AS ts",
    )
    results = _lookup_state_as_of(
        results,
        logs.accounts,
        "account_id",
        ["address", "card_id", "savings_account_id"],
    )
    results = _lookup_state_as_of(
        results,
        logs.cards,
        "account.card_id",
        ["credit_used", "monthly_limit", "status"],
    )
    results = _lookup_state_as_of(
        results,
        logs.savings,
        "account.savings_account_id",
        ["balance", "interest_rate_percent"],
    )
    return results.selectExpr(
        "seq AS request_id",
        "account.*",
        "card.credit_used",
        "card.monthly_limit",
        "card.status AS card_status",
        "savings.balance",
        "savings.interest_rate_percent",
    )


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined version history of each account, its card and its savings account."""
    return with_text_bounds(build_timeline(read_logs(spark, data_dir)))


def as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time customer state for each row of ``state_requests``."""
    requests = read_table(spark, data_dir, "state_requests")
    return resolve_as_of_requests(requests, read_logs(spark, data_dir))
