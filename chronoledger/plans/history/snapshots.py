"""Point-in-time table snapshots and the differences between them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import ALL_FIELDS
from chronoledger.functions.expressions import (
    exprs,
    matching_condition_names,
    quoted,
    struct_of,
)
from chronoledger.functions.times import SECOND, epoch_ms
from chronoledger.operators.frames import union_domains, with_text_bounds
from chronoledger.operators.replay import final_value, snapshot
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs


def diff_snapshots(log: ChangeLog, old_ms: int, new_ms: int) -> DataFrame:
    """Return records added or changed between the snapshots just before ``old_ms`` and ``new_ms``.

    Both states are computed in one aggregation. Changes reverted in between are ignored.
    """
    in_old_snapshot = f"ts < {old_ms}"
    states = (
        log.events.where(f"ts < {new_ms}")
        .groupBy("id")
        .agg(
            *exprs(
                f"bool_or({in_old_snapshot}) AS existed",
                f"{struct_of({f: final_value(log, f, in_old_snapshot) for f in log.fields})} AS old",
                f"{struct_of({f: final_value(log, f) for f in log.fields})} AS new",
            )
        )
    )
    events_in_range = log.events.where(f"ts >= {old_ms} AND ts < {new_ms}")
    event_counts = events_in_range.groupBy("id").agg(
        *exprs("count(DISTINCT seq) AS events")
    )
    changed_fields = matching_condition_names(
        {
            f: f"old.{quoted(f)} IS DISTINCT FROM new.{quoted(f)}"
            for f in sorted(log.fields)
        }
    )
    changed = states.where("NOT existed OR old <> new").join(event_counts, "id")
    return changed.selectExpr(
        "id",
        "IF(existed, 'changed', 'added') AS change_type",
        f"concat_ws(',', {changed_fields}) AS changed_fields",
        "events",
    )


def snapshot_at_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: date | datetime = date(2024, 7, 1),
) -> DataFrame:
    """Publish a snapshot of each table as of ``at``, including all events within that second."""
    end_of_second = (epoch_ms(at) // SECOND + 1) * SECOND
    tables = {
        log.domain.name: snapshot(log, end_of_second)
        for log in read_logs(spark, data_dir)
    }
    store = TableStore(spark, output_dir).publish(tables)
    published = union_domains({name: store.read(name) for name in tables})
    return with_text_bounds(
        published.selectExpr("domain", "id", "seq", "eff_from", "eff_to", *ALL_FIELDS)
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    since: date | datetime = date(2024, 7, 1),
    until: date | datetime = date(2024, 10, 1),
) -> DataFrame:
    """Return records added or changed between ``since`` and ``until``, with the changed fields."""
    return union_domains(
        {
            log.domain.name: diff_snapshots(log, epoch_ms(since), epoch_ms(until))
            for log in read_logs(spark, data_dir)
        }
    )
