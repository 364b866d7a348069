"""Reconcile reward grants and payments back to referrals, in the opposite direction to the report's joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, expr, isnotnull

from vouchline.functions.times import month_or_unknown, to_local_time
from vouchline.operators.distribution import measure_distribution
from vouchline.operators.joins import lookup_join
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.plans.current import get_current_referrals
from vouchline.plans.report.rules import is_new_transaction, is_paid
from vouchline.schema import REFERRALS, REWARD_LOGS, ROW_POS, TRANSACTIONS
from vouchline.sources.exports import Exports, Source


def grant_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Match each logged reward grant to a referral and a paid transaction, and report the first check that fails."""
    exports = Exports(spark, source, REWARD_LOGS, REFERRALS, TRANSACTIONS)
    join_keys = ("user_referral_id", "source_transaction_id")
    grants = exports.typed(REWARD_LOGS, *join_keys, "is_reward_granted").filter(
        "is_reward_granted"
    )
    hot_keys = measure_distribution(grants, join_keys).hot

    referrals = get_current_referrals(exports, "transaction_id").selectExpr(
        "referral_id AS user_referral_id",
        "transaction_id AS referral_transaction_id",
        "true AS is_known",
    )
    payments = (
        exports.text(TRANSACTIONS, "transaction_id", "transaction_status")
        .groupBy(expr("transaction_id AS source_transaction_id"))
        .agg(bool_and(is_paid()).alias("always_paid"))
    )
    joined = grants
    for join_key, lookup_df in zip(join_keys, (referrals, payments)):
        joined = lookup_join(joined, lookup_df, join_key, hot=hot_keys[join_key])

    outcome_sql = """CASE WHEN is_known IS NULL THEN 'unknown_referral'
        WHEN source_transaction_id IS NULL THEN 'no_source'
        WHEN referral_transaction_id IS DISTINCT FROM source_transaction_id THEN 'other_transaction'
        WHEN always_paid IS NULL THEN 'transaction_not_found'
        WHEN NOT always_paid THEN 'not_paid'
        ELSE 'ok' END AS outcome"""
    return joined.selectExpr(
        ROW_POS, *join_keys, "referral_transaction_id", outcome_sql
    )


def referred_transaction_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of new paid memberships attributed to a referral, per club and local month."""
    exports = Exports(spark, source, TRANSACTIONS, REFERRALS)
    month = month_or_unknown(to_local_time("transaction_at", "timezone_transaction"))
    sales = exports.typed(TRANSACTIONS).filter(
        isnotnull("transaction_id") & is_paid() & is_new_transaction()
    )
    sales = sales.select(
        ROW_POS, "transaction_id", "transaction_location", month.alias("month")
    )
    referred_ids = get_current_referrals(exports, "transaction_id").selectExpr(
        "transaction_id", "true AS is_referred"
    )
    return (
        drop_duplicate_rows(sales, ["transaction_id"])
        .join(referred_ids.distinct(), "transaction_id", "left")
        .groupBy("transaction_location", "month")
        .agg(expr("count(*) AS transactions"), expr("count(is_referred) AS referred"))
        .selectExpr("*", "referred / transactions AS referred_share")
    )
