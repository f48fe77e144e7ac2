"""Group each key's rows into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import only_if, struct_of
from chronoledger.operators.running import following, latest, max_before, running_sum
from chronoledger.operators.slices import Slices


def sessionize(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    gap: int,
    end_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``session_start``, the start time of each row's session.

    Args:
        df: The input DataFrame, which is read more than once.
        key_col: The column to partition sessions by.
        order_cols: The event time column, followed by tie-breakers. Each key's rows are
            deduplicated on these columns.
        gap: The maximum inactivity gap within a session. Session duration is unbounded.
        end_col: The end time column if rows are intervals, such as sessions being merged.
        weight_col: A column to sum per session. If set, each session's last row gets a ``session``
            struct with its ``end`` and total ``weight``, avoiding a ``groupBy`` shuffle. The struct
            is null on all other rows.
    """
    start_col = order_cols[0]
    slices = Slices.measure(df, [key_col], order_cols)
    is_session_start = f"_reached IS NULL OR {start_col} - _reached > {gap}"
    window_cols = {"_reached": max_before(end_col or start_col)}
    session_cols = {"session_start": latest(only_if(is_session_start, start_col))}
    if weight_col:
        window_cols |= {
            "_weight": running_sum(weight_col),
            "_next_start": following(start_col),
        }
        session_cols["_weight_before"] = latest(
            only_if(is_session_start, f"_weight - {weight_col}")
        )
    sessionized_df = slices.scan(
        slices.scan(df, window_cols, drop_copies=True), session_cols
    )
    if not weight_col:
        return sessionized_df
    session_end = f"greatest(_reached, {end_col or start_col})"
    session_struct = struct_of(
        {"end": session_end, "weight": "_weight - _weight_before"}
    )
    is_session_end = f"_next_start IS NULL OR _next_start - {session_end} > {gap}"
    return sessionized_df.selectExpr(
        "*", f"{only_if(is_session_end, session_struct)} AS session"
    )
