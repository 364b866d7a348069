"""Exact counts over a trailing time window, without a self-join.

A row or distinct value is in the window from the time it occurs until the span has elapsed. Each such interval
becomes a +1 event at its start and a -1 event at its end, and their running sum gives the counts at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from vouchline.functions.times import epoch_micros, from_epoch_micros
from vouchline.operators.windows import with_window_measures, cumulative
from vouchline.workspace import materialize


def count_in_trailing_window(
    df: DataFrame, *, row_id: str, key: str, time: str, value: str, span_micros: int
) -> DataFrame:
    """For each row, count its key's rows (``window_rows``) and distinct non-null values (``window_values``) in the window.

    The window runs from ``span_micros`` before the row's time up to that time, both inclusive. ``row_id`` must be
    unique, and neither it nor ``time`` may be null. The result has ``row_id``, ``key``, ``time`` and the counts.
    """
    duration_sql = f"{span_micros + 1}L"
    records = materialize(
        df.select(
            row_id, key, epoch_micros(time).alias("at"), col(value).alias("value")
        )
    )

    row_deltas = records.selectExpr(
        key, f"stack(2, at, 1, at + {duration_sql}, -1) AS (at, row_change)"
    )
    deltas = (
        row_deltas.unionByName(
            _build_window_events(records, key, duration_sql), allowMissingColumns=True
        )
        .groupBy(key, "at")
        .agg(
            expr("sum(row_change) AS row_change"),
            expr("sum(value_change) AS value_change"),
        )
    )
    # Deltas have a null row id, so they sort before records with the same timestamp.
    timeline = deltas.unionByName(records.drop("value"), allowMissingColumns=True)
    running_totals = with_window_measures(
        timeline,
        [key],
        ["at", row_id],
        window_rows=cumulative("sum", "row_change"),
        window_values=cumulative("sum", "coalesce(value_change, 0)"),
    )
    return running_totals.filter(isnotnull(row_id)).select(
        row_id, key, from_epoch_micros("at").alias(time), "window_rows", "window_values"
    )


def _build_window_events(records: DataFrame, key: str, duration_sql: str) -> DataFrame:
    """Emit +1 when a distinct value enters the window and -1 when it leaves.

    Time is bucketed by the window duration. Within a bucket, a value can leave at most once (one duration after its
    last occurrence in the previous bucket) and enter at most once (at its first occurrence). If it recurs before
    it would leave, neither event is emitted.
    """
    buckets = (
        records.filter("value IS NOT NULL")
        .selectExpr(
            key,
            "value",
            f"stack(2, at, true, at + {duration_sql}, false) AS (at, occurs)",
        )
        .groupBy(key, "value", expr(f"at - pmod(at, {duration_sql})"))
        .agg(
            expr("min(at) FILTER (WHERE occurs) AS enters"),
            expr("max(at) FILTER (WHERE NOT occurs) AS leaves"),
        )
    )
    return (
        buckets.filter("(enters <= leaves) IS NOT TRUE")
        .selectExpr(key, "stack(2, enters, 1, leaves, -1) AS (at, value_change)")
        .filter("at IS NOT NULL")
    )
