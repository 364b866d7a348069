"""Current and month-end snapshots of the reward decision log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from vouchline.functions.times import month_of
from vouchline.operators.reduction import latest_per_key
from vouchline.plans.current import latest_referral_log, get_reward_decisions
from vouchline.schema import REWARD_LOGS, ROW_POS
from vouchline.sources.exports import Exports, Source


def current_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reward decision for each referral, including referrals that are absent from the report."""
    detail_columns = ("created_at", "is_reward_granted", "source_transaction_id")
    logs_df = Exports(spark, source, REWARD_LOGS).typed(
        REWARD_LOGS, "user_referral_id", *detail_columns
    )
    latest_logs_df = latest_referral_log(logs_df, count_as="history_rows")
    return latest_logs_df.select(
        "user_referral_id", ROW_POS, *detail_columns, "history_rows"
    )


def month_end_grant_state(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the reward log to count the referrals with a granted reward at the end of each UTC month.

    Totals are running sums of monthly deltas, which avoids forward-filling state through months without decisions.
    Partitions of both windows hold at most one row per calendar month.
    """
    logs_df = get_reward_decisions(Exports(spark, source, REWARD_LOGS))
    logs_with_month_df = logs_df.withColumn("month", trunc("created_at", "month"))
    monthly_states_df = (
        latest_per_key(
            logs_with_month_df, ["user_referral_id", "month"], ["created_at"]
        )
        .filter("user_referral_id IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr("user_referral_id", "month", "is_reward_granted IS TRUE AS granted")
        .selectExpr(
            "*",
            "lag(granted) OVER (PARTITION BY user_referral_id ORDER BY month) AS before",
        )
    )
    monthly_deltas_df = monthly_states_df.groupBy("month").agg(
        expr("count_if(before IS NULL) AS first_seen"),
        expr("count_if(granted AND before IS NOT TRUE) AS newly_granted"),
        expr("count_if(before AND NOT granted) AS revoked"),
    )
    return monthly_deltas_df.select(
        month_of("month").alias("month"),
        expr("sum(first_seen) OVER (ORDER BY month) AS referrals"),
        expr("sum(newly_granted - revoked) OVER (ORDER BY month) AS granted"),
        "newly_granted",
        "revoked",
    )
