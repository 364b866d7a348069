"""Connected components of users linked, directly or transitively, by shared phone numbers or transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.operators.graphs.components import (
    connected_components,
    build_shared_value_edges,
)
from vouchline.operators.joins import skew_aware_join
from vouchline.plans.current import get_current_referrals, latest_user
from vouchline.schema import REFERRALS, USERS
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize, materialize_counted


def fraud_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Group referrers into rings connected by shared referee phone numbers or transaction ids."""
    referrals = get_current_referrals(
        Exports(spark, source, REFERRALS),
        "referrer_id",
        "referee_phone",
        "transaction_id",
    )
    referrals = materialize(
        referrals.select("referrer_id", "referee_phone", "transaction_id").filter(
            "referrer_id IS NOT NULL"
        )
    )
    identifiers = referrals.selectExpr(
        "referrer_id",
        "posexplode(array(referee_phone, transaction_id)) AS (kind, value)",
    )
    edges = build_shared_value_edges(
        identifiers.filter("value IS NOT NULL"), "referrer_id", ["value", "kind"]
    )
    members, member_count = materialize_counted(
        connected_components(edges).withColumnRenamed("node", "referrer_id")
    )

    ring_stats = (
        members.join(referrals.groupBy("referrer_id").count(), "referrer_id")
        .groupBy("component")
        .agg(
            expr("min(referrer_id) AS ring_id"),
            expr("count(*) AS ring_size"),
            expr("sum(count) AS ring_referrals"),
        )
    )
    return skew_aware_join(
        members, ring_stats, "component", "referrer_id", member_count
    ).drop("component")


def duplicate_member_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate accounts by shared current or past phone numbers and select a surviving account per group.

    The survivorship rule prefers non-deleted accounts, then the latest expiry date, then the smallest id.
    """
    exports = Exports(spark, source, USERS)
    phones = exports.text(USERS, "user_id", "phone_number").dropna()
    edges = build_shared_value_edges(phones, "user_id", ["phone_number"])
    members, member_count = materialize_counted(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )

    # Users sharing a phone number are in the same component, so assign it to one of them to avoid double counting.
    phone_counts = (
        phones.groupBy("phone_number")
        .agg(expr("min(user_id) AS user_id"))
        .groupBy("user_id")
        .count()
    )
    accounts = latest_user(
        exports.typed(USERS, "id", "user_id", "membership_expired_date", "is_deleted")
    )
    survivor_sort_key = """struct(is_deleted IS NOT FALSE, membership_expired_date IS NULL,
        -unix_date(membership_expired_date), user_id)"""
    duplicate_groups = (
        members.join(accounts, "user_id")
        .join(phone_counts, "user_id", "left")
        .groupBy("component")
        .agg(
            expr(f"min_by(user_id, {survivor_sort_key}) AS surviving_user_id"),
            expr("count(*) AS accounts"),
            expr("sum(count) AS phones"),
        )
    )
    return skew_aware_join(
        members, duplicate_groups, "component", "user_id", member_count
    ).drop("component")
