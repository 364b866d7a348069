"""Streaming alerts for bursts of activity: high-volume referrers and reward retry storms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from vouchline.functions.times import MICROS_PER_MINUTE, period_start
from vouchline.schema import REFERRALS, REWARD_LOGS
from vouchline.sources.tables import HistoryTable, UpsertTable
from vouchline.streaming.inbox import (
    Inbox,
    create_foreach_batch_writer,
    create_upsert_writer,
)

# A longer gap between two reward decisions for the same referral starts a new session.
SESSION_GAP_MINUTES = 10

# Aggregates that merge intervals of a referral's reward log into a single interval.
_SESSION_AGGREGATES = (
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
    "sum(log_rows) AS log_rows",
    "sum(granted_rows) AS granted_rows",
)


def stream_referrer_alerts(
    spark: SparkSession, inbox: Inbox, target: str, min_referrals: int = 5
) -> DataFrame:
    """Alert when a referrer makes at least ``min_referrals`` distinct referrals within a one-hour sliding window.

    Windows slide every 15 minutes, aligned to UTC. Returns the ``alerts`` table stored under ``target``.
    """
    referrals = (
        inbox.typed(spark, REFERRALS)
        .select("referrer_id", "referral_id", "referral_at")
        .dropna()
    )
    alerts = (
        referrals.select(
            "referrer_id", "referral_id", window("referral_at", "1 hour", "15 minutes")
        )
        .selectExpr("referrer_id", "referral_id", "window.start AS window_start")
        .dropDuplicates()
        .groupBy("referrer_id", "window_start")
        .agg(expr("count(*) AS referrals"))
        .filter(f"referrals >= {min_referrals}")
    )
    table = UpsertTable(spark, f"{target}/alerts", ["referrer_id", "window_start"])
    inbox.run(spark, target, alerts=create_upsert_writer(alerts, table))
    return table.read()


def stream_reward_retry_storms(
    spark: SparkSession, inbox: Inbox, target: str, min_rows: int = 5
) -> DataFrame:
    """Detect sessions with at least ``min_rows`` reward decisions for the same referral.

    Rows in the same ``SESSION_GAP_MINUTES`` period always share a session, so each batch is pre-aggregated by
    referral and period. This leaves at most six rows per referral per hour, regardless of the retry count. Sessions
    are recomputed from these aggregates for every referral in the batch, so a late row can merge two sessions.
    Returns the ``storms`` table stored under ``target``.
    """
    periods = HistoryTable(spark, f"{target}/periods", "user_referral_id")
    storms = UpsertTable(spark, f"{target}/storms", ["user_referral_id"])

    def update_storms(batch_df: DataFrame, batch_id: int) -> None:
        periods.append(batch_id, _merge_intervals(batch_df, "period"))
        batch_keys = (
            periods.read_batches([batch_id]).select("user_referral_id").distinct()
        )
        affected_periods = periods.rows_for(batch_id).join(
            batch_keys, "user_referral_id", "semi"
        )
        storms.append(
            batch_id,
            _sessionize(_merge_intervals(affected_periods, "period")).filter(
                f"log_rows >= {min_rows}"
            ),
        )

    logs = (
        inbox.typed(spark, REWARD_LOGS)
        .filter("user_referral_id IS NOT NULL AND created_at IS NOT NULL")
        .withColumn(
            "period",
            period_start("created_at", SESSION_GAP_MINUTES * MICROS_PER_MINUTE),
        )
        .selectExpr(
            "user_referral_id",
            "period",
            "created_at AS first_at",
            "created_at AS last_at",
            "1 AS log_rows",
            "int(is_reward_granted IS TRUE) AS granted_rows",
        )
    )
    inbox.run(spark, target, storms=create_foreach_batch_writer(logs, update_storms))
    return storms.read()


def _merge_intervals(intervals: DataFrame, group_column: str) -> DataFrame:
    return intervals.groupBy("user_referral_id", group_column).agg(
        *map(expr, _SESSION_AGGREGATES)
    )


def _sessionize(periods: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY user_referral_id ORDER BY period)"
    is_new_session = f"first_at - lag(last_at) {over_clause} > INTERVAL {SESSION_GAP_MINUTES} MINUTES AS after_pause"
    with_session_ids = periods.selectExpr("*", is_new_session).selectExpr(
        "*", f"count_if(after_pause) {over_clause} AS session"
    )
    return _merge_intervals(with_session_ids, "session").drop("session")
