"""Detect illegitimate referral claims: shared transactions, repeated referees and self-referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.times import MICROS_PER_SECOND, micros_between
from vouchline.operators.distribution import find_hot_keys
from vouchline.operators.joins import lookup_join
from vouchline.operators.windows import (
    lead_measure,
    with_window_measures,
    lag_measure,
    cumulative,
)
from vouchline.plans.current import (
    CLAIM_ORDER,
    get_current_referrals,
    latest_referral_log,
    latest_user,
    get_reward_decisions,
)
from vouchline.plans.report.enrichment import join_referral_log
from vouchline.schema import REFERRALS, REWARD_LOGS, TRANSACTIONS, USERS
from vouchline.sources.exports import Exports, Source


def shared_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions claimed by more than one referral. Duplicate rows of a referral count once."""
    exports = Exports(spark, source, REFERRALS, REWARD_LOGS, TRANSACTIONS)
    claims_df = get_current_referrals(
        exports, "transaction_id", "referrer_id", "referral_at"
    )
    latest_logs_df = latest_referral_log(get_reward_decisions(exports))
    shared_df = (
        join_referral_log(
            claims_df.filter("transaction_id IS NOT NULL"), latest_logs_df
        )
        .groupBy("transaction_id")
        .agg(
            expr("count(*) AS referrals"),
            expr("count(DISTINCT referrer_id) AS referrers"),
            expr("count_if(is_reward_granted) AS granted_referrals"),
            expr(f"min({CLAIM_ORDER}).referral_id AS first_referral_id"),
        )
        .filter("referrals > 1")
    )
    transactions_df = exports.text(TRANSACTIONS, "transaction_id").selectExpr(
        "transaction_id", "true AS transaction_found"
    )
    return shared_df.join(transactions_df.distinct(), "transaction_id", "left").fillna(
        False
    )


def repeated_referee_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Find referees who were referred more than once, matched by phone, and link each claim to the first."""
    referrals_df = get_current_referrals(
        Exports(spark, source, REFERRALS), "referee_phone", "referrer_id", "referral_at"
    )
    order_by = ["undated", "referral_at", "referral_id"]
    claims_df = with_window_measures(
        referrals_df.filter("referee_phone IS NOT NULL").selectExpr(
            "referee_phone",
            "referrer_id",
            "referral_at IS NULL AS undated",
            "referral_at",
            "referral_id",
        ),
        ["referee_phone"],
        order_by,
        claim_no=cumulative("sum", "1"),
        first=cumulative("min", f"struct({', '.join(order_by)}, referrer_id)"),
        previous_at=lag_measure("referral_at"),
        is_followed=lead_measure("true"),
    )
    return (
        claims_df.filter("claim_no > 1 OR is_followed")
        .withColumn("gap", micros_between("previous_at", "referral_at"))
        .selectExpr(
            "referral_id",
            "referee_phone",
            "claim_no",
            "referrer_id",
            "first.referral_id AS first_referral_id",
            "first.referrer_id AS first_referrer_id",
            "(referrer_id = first.referrer_id) IS TRUE AS same_referrer",
            f"gap DIV {MICROS_PER_SECOND} AS seconds_since_previous",
        )
    )


def self_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Find members who referred themselves, matched by id or by a current or former phone number."""
    exports = Exports(spark, source, REFERRALS, USERS)
    join_keys = ("referrer_id", "referee_phone")
    user_logs_df = exports.typed(USERS, "id", "user_id", "phone_number")
    member_phones_df = (
        user_logs_df.selectExpr("*", "false AS is_current")
        .unionByName(latest_user(user_logs_df).selectExpr("*", "true AS is_current"))
        .groupBy(expr("user_id AS referrer_id"), expr("phone_number AS referee_phone"))
        .agg(expr("max(is_current) AS is_current"))
    )
    hot_keys = find_hot_keys(exports.text(REFERRALS, *join_keys), join_keys)
    return (
        lookup_join(
            get_current_referrals(exports, *join_keys, "referee_id"),
            member_phones_df,
            join_keys,
            hot=hot_keys,
        )
        .selectExpr(
            "referral_id",
            "referrer_id",
            "(referee_id = referrer_id) IS TRUE AS same_id",
            "is_current IS TRUE AS current_phone",
            "is_current IS FALSE AS former_phone",
        )
        .filter("same_id OR current_phone OR former_phone")
    )
