"""Debug views that show each business rule's result alongside its input columns."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.plans.report import rules
from vouchline.plans.report.counts import count_by_validity
from vouchline.plans.report.validation import VERDICT_COLUMN, verdicts
from vouchline.plans.steps.joining import join_referrals_with
from vouchline.schema import (
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    USERS,
)
from vouchline.sources.exports import Exports, Source


def _evaluate_rule(
    spark: SparkSession, source: Source, rule_name: str, table: str, input_column: str
) -> DataFrame:
    return join_referrals_with(
        spark,
        source,
        [table],
        input_column,
        rules.REWARD_RULES[rule_name](input_column).alias(rule_name),
    )


def has_reward_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral has a reward of at least one day."""
    return _evaluate_rule(spark, source, "has_reward", REWARDS, "num_reward_days")


def is_successful_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral has a successful status."""
    return _evaluate_rule(spark, source, "is_successful", STATUSES, "referral_status")


def has_transaction_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral has a transaction id."""
    referrals_df = Exports(spark, source, REFERRALS).text(REFERRALS, "transaction_id")
    return referrals_df.withColumn("has_transaction", rules.has_transaction())


def is_paid_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral's transaction has a paid status."""
    return _evaluate_rule(spark, source, "is_paid", TRANSACTIONS, "transaction_status")


def is_new_transaction_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral's transaction is for a new membership."""
    return _evaluate_rule(
        spark, source, "is_new_transaction", TRANSACTIONS, "transaction_type"
    )


def same_month_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral and its transaction fall in the same month in local time."""
    return verdicts(spark, source).select(
        ROW_POS, "local_referral_at", "local_transaction_at", "same_month"
    )


def membership_active_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referrer's membership was active on the referral date."""
    input_columns = ("local_referral_at", "referrer_membership_expired")
    return verdicts(spark, source).select(ROW_POS, *input_columns, "membership_active")


def referrer_not_deleted_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral's referrer has an account that is not deleted."""
    return _evaluate_rule(
        spark, source, "referrer_not_deleted", USERS, "referrer_is_deleted"
    )


def reward_granted_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral's latest reward decision granted the reward."""
    return _evaluate_rule(
        spark, source, "reward_granted", REWARD_LOGS, "is_reward_granted"
    )


def valid_rewarded_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return how many of the nine reward rules each referral fails, and the resulting ``valid_rewarded`` flag."""
    return verdicts(spark, source).select(
        ROW_POS, rules.failed_rules().alias("failed_rules"), "valid_rewarded"
    )


def valid_unrewarded_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each referral is pending or failed and has no reward."""
    valid_unrewarded = rules.is_valid_unrewarded().alias("valid_unrewarded")
    return join_referrals_with(
        spark,
        source,
        [STATUSES, REWARDS],
        "referral_status",
        "num_reward_days",
        valid_unrewarded,
    )


def verdict_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's verdict with its ``valid_rewarded`` and ``valid_unrewarded`` flags."""
    return verdicts(spark, source).select(
        ROW_POS, "valid_rewarded", "valid_unrewarded", VERDICT_COLUMN
    )


def verdict_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid and invalid report rows."""
    return count_by_validity(verdicts(spark, source))
