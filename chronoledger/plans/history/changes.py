"""Change histories that exclude no-op events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from chronoledger.changelog import EVENT_ORDER, ChangeLog
from chronoledger.domains import ACCOUNTS
from chronoledger.functions.expressions import (
    exprs,
    literal,
    only_if,
    quoted,
    struct_of,
)
from chronoledger.operators.frames import union_domains, with_text_bounds
from chronoledger.operators.replay import RUN_END, replay, validity
from chronoledger.operators.running import latest
from chronoledger.sources.tables import read_log, read_logs

CONTACT_FIELDS = ("address", "email", "phone_number")


def get_field_changes(log: ChangeLog) -> DataFrame:
    """Return one row for each field that an event changed, with its old and new value.

    Numeric fields use ``old_number`` and ``new_number``; others use ``old_text`` and ``new_text``.
    """
    states = replay(log, compare=log.fields, ends=False)

    def build_change_expr(field: str) -> str:
        is_numeric = isinstance(states.schema[field].dataType, NumericType)
        values = {"old": f"old.{quoted(field)}", "new": quoted(field)}
        text_exprs = {
            f"{k}_text": f"string({'NULL' if is_numeric else v})"
            for k, v in values.items()
        }
        number_exprs = {
            f"{k}_number": f"double({v if is_numeric else 'NULL'})"
            for k, v in values.items()
        }
        change_struct = struct_of(
            {"field_name": literal(field), **text_exprs, **number_exprs}
        )
        return only_if(
            f"{values['old']} IS DISTINCT FROM {values['new']}", change_struct
        )

    explode_expr = (
        f"explode(array({', '.join(map(build_change_expr, log.fields))})) AS change"
    )
    return (
        states.selectExpr("seq", "id", "ts", explode_expr)
        .where("change IS NOT NULL")
        .selectExpr(
            "seq", "change.field_name", "id", "ts", "change.* EXCEPT (field_name)"
        )
    )


def build_compacted_history(log: ChangeLog, tracked_fields: Sequence[str]) -> DataFrame:
    """Build an SCD type 2 history that starts a version only when a tracked field changes."""
    states = replay(log, [], compare=tracked_fields)
    version_start = only_if(
        f"old IS DISTINCT FROM {struct_of(tracked_fields)}", EVENT_ORDER
    )
    versions = (
        log.slices.scan(states, {"run": latest(version_start)})
        .groupBy(
            *exprs("id", "run.ts AS ts", "run.seq AS seq", *map(quoted, tracked_fields))
        )
        .agg(*exprs("count(*) AS events", f"{RUN_END} AS next_ts"))
    )
    return versions.selectExpr(
        "id", "seq", *validity(), *map(quoted, tracked_fields), "events"
    )


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of every field change in all three tables."""
    return union_domains(
        {log.domain.name: get_field_changes(log) for log in read_logs(spark, data_dir)}
    )


def compacted_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's contact details over time: a version per change of address, email or phone."""
    return with_text_bounds(
        build_compacted_history(read_log(spark, data_dir, ACCOUNTS), CONTACT_FIELDS)
    )
