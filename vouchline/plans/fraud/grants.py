"""Detect reward grant anomalies that are not visible from the latest decision alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.labels import label_is, tidy
from vouchline.operators.distribution import find_hot_keys
from vouchline.operators.reduction import latest_per_key
from vouchline.operators.windows import with_window_measures, lag_measure
from vouchline.plans.current import (
    get_current_referrals,
    latest_referral_log,
    get_reward_decisions,
)
from vouchline.plans.report.enrichment import join_referral_log, join_transaction
from vouchline.schema import REFERRALS, REWARD_LOGS, TRANSACTIONS
from vouchline.sources.exports import Exports, Source

# Transaction statuses that reverse a payment.
REVERSAL_STATUSES = ("Refunded", "Void")


def reward_grant_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find referrals whose reward was granted more than once, revoked, or granted and refused at the same timestamp.

    Duplicate decisions count once. When timestamps tie, a refusal is ordered before a grant.
    """
    logs_df = get_reward_decisions(Exports(spark, source, REWARD_LOGS))
    decisions_df = (
        logs_df.dropna()
        .groupBy("user_referral_id", "created_at")
        .agg(
            expr("max(is_reward_granted) AS granted"),
            expr("NOT min(is_reward_granted) AS refused"),
        )
    )
    return (
        with_window_measures(
            decisions_df,
            ["user_referral_id"],
            ["created_at"],
            was_granted=lag_measure("granted"),
        )
        .groupBy("user_referral_id")
        .agg(
            expr("count_if(granted) AS grants"),
            expr("count_if(refused AND was_granted) AS revocations"),
            expr("count_if(granted AND refused) AS conflicts"),
            expr("min(created_at) FILTER (WHERE granted) AS first_granted_at"),
            expr("max(created_at) FILTER (WHERE granted) AS last_granted_at"),
        )
        .filter("grants > 1 OR revocations > 0 OR conflicts > 0")
    )


def reward_clawbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Find rewards that are still granted although their transaction's latest status is refunded or void.

    The report misses these: a refund is a separate transaction row, so the original row still validates the referral.
    """
    exports = Exports(spark, source, REFERRALS, REWARD_LOGS, TRANSACTIONS)
    latest_logs_df = latest_referral_log(get_reward_decisions(exports))
    referrals_df = join_referral_log(
        get_current_referrals(exports, "referrer_id", "transaction_id"), latest_logs_df
    )

    transactions_df = exports.typed(
        TRANSACTIONS, "transaction_id", "transaction_status", "transaction_at"
    )
    # Tiebreaker: a reversal with the same timestamp as its payment counts as the later record.
    transactions_df = transactions_df.withColumn(
        "is_reversal", label_is("transaction_status", *REVERSAL_STATUSES)
    )
    reversals_df = latest_per_key(
        transactions_df, ["transaction_id"], ["transaction_at", "is_reversal"]
    ).filter("is_reversal")

    hot_keys = find_hot_keys(
        exports.text(REFERRALS, "transaction_id").dropna(), "transaction_id"
    )
    return (
        join_transaction(referrals_df, reversals_df, hot_keys)
        .filter("is_reward_granted AND is_reversal")
        .select(
            "referral_id",
            "referrer_id",
            "transaction_id",
            tidy("transaction_status").alias("transaction_status"),
            expr("transaction_at AS reversed_at"),
            "reward_granted_at",
        )
    )
