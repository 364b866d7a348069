"""Point-in-time member lookups. The effective version is the row with the highest id saved by a given timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit, struct

from vouchline.functions.times import month_index, month_of
from vouchline.operators.joins import skew_aware_join
from vouchline.operators.windows import with_window_measures, cumulative
from vouchline.plans.current import get_current_referrals
from vouchline.plans.history.members import MEMBER_DETAIL_COLUMNS
from vouchline.schema import REFERRALS, ROW_POS, USER_SAVES, USERS
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize


def get_member_versions(exports: Exports, *detail_columns: str) -> DataFrame:
    """Return each member version as ``user_id``, its first save timestamp ``at``, and a ``member`` struct.

    The greatest struct takes precedence. Rows without a save timestamp are never effective and are dropped.
    """
    save_times_df = (
        exports.typed(USER_SAVES)
        .groupBy(expr("user_log_id AS id"))
        .agg(expr("min(saved_at) AS at"))
    )
    versions_df = skew_aware_join(
        exports.typed(USERS, "id", "user_id", *detail_columns).dropna(
            subset=["id", "user_id"]
        ),
        save_times_df,
        "id",
    )
    member_expr = f"struct(id, ~{ROW_POS} AS precedence, {ROW_POS}, {', '.join(detail_columns)}) AS member"
    return versions_df.filter("at IS NOT NULL").selectExpr(
        ROW_POS, "user_id", "at", member_expr
    )


def join_member_as_of(events_df: DataFrame, exports: Exports) -> DataFrame:
    """As-of join ``events_df`` (``row_pos``, ``user_id``, ``at``) to the effective ``member`` version, or null if none.

    Versions and events are unioned into one timeline per member. A regular join would pair every event with
    every version.
    """
    versions_df = get_member_versions(exports, *MEMBER_DETAIL_COLUMNS).withColumn(
        "is_moment", lit(False)
    )
    timeline_df = versions_df.unionByName(
        events_df.withColumn("is_moment", lit(True)), allowMissingColumns=True
    )
    # A version sorts before events with the same timestamp, so it is already effective for them.
    filled_df = with_window_measures(
        timeline_df,
        ["user_id"],
        ["at", "is_moment", ROW_POS],
        held=cumulative("max", "member"),
    )
    return filled_df.filter("is_moment").select(
        *events_df.columns, col("held").alias("member")
    )


def member_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Count members active at the start of each UTC month, per club, and the share who made a referral."""
    exports = Exports(spark, source, USERS, USER_SAVES, REFERRALS)
    monthly_referrals_df = materialize(
        get_current_referrals(exports, "referrer_id", "referral_at")
        .filter("referral_at IS NOT NULL")
        .withColumn(
            "period",
            struct(
                month_index("referral_at").alias("no"),
                month_of("referral_at").alias("name"),
            ),
        )
        .groupBy(expr("referrer_id AS user_id"), "period")
        .agg(expr("count(*) AS referrals"))
    )
    # The collected set stays small: one entry per calendar month.
    periods = monthly_referrals_df.selectExpr("collect_set(period)").scalar()
    active_members_df = (
        _get_active_intervals(exports)
        .withColumn("periods", periods)
        .selectExpr(
            "user_id",
            "homeclub",
            "explode(filter(periods, p -> p.no BETWEEN first AND last)) AS period",
        )
    )
    return (
        active_members_df.join(monthly_referrals_df, ["user_id", "period"], "left")
        .groupBy(expr("period.name AS month"), "homeclub")
        .agg(
            expr("count(*) AS active_members"),
            expr("count(referrals) AS referring_members"),
            expr("coalesce(sum(referrals), 0) AS referrals"),
            expr("count(referrals) / count(*) AS participation"),
        )
    )


def _get_active_intervals(exports: Exports) -> DataFrame:
    """Return the ``first`` and ``last`` month index of each interval in which a member is active under one version.

    Versions are pre-aggregated to one per member and month, so window partitions are bounded by the number of months.
    """
    next_month_start = month_index(expr("at - INTERVAL 1 MICROSECOND")) + 1
    over_clause = "OVER (PARTITION BY user_id ORDER BY first)"
    return (
        get_member_versions(
            exports, "homeclub", "membership_expired_date", "is_deleted"
        )
        .groupBy("user_id", next_month_start.alias("first"))
        .agg(expr("max(member) AS member"))
        .selectExpr(
            "user_id",
            "first",
            f"max(member) {over_clause} AS held",
            f"lead(first) {over_clause} AS replaced",
        )
        .filter("NOT held.is_deleted AND held.membership_expired_date IS NOT NULL")
        .withColumn(
            "last",
            least(
                col("replaced") - 1, month_index(col("held.membership_expired_date"))
            ),
        )
        .select("user_id", "held.homeclub", "first", "last")
    )
