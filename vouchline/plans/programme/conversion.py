"""Referral-to-payment metrics: cohort conversion, payment lag and ageing of pending referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, percentile_approx

from vouchline.functions.labels import label_is, tidy
from vouchline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    month_index,
    month_of,
)
from vouchline.operators.distribution import find_hot_keys, measure_distribution
from vouchline.operators.joins import broadcast_if_small, lookup_join
from vouchline.operators.windows import with_window_measures, reverse_cumulative
from vouchline.plans.current import get_current_referrals, latest_user
from vouchline.plans.report.rules import is_new_transaction, is_paid
from vouchline.schema import PENDING, REFERRALS, ROW_POS, STATUSES, TRANSACTIONS, USERS
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize_counted

# Inclusive upper bound of each age band, in whole days.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"

LAG_PERCENTILES = (50, 90, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def conversion_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversion to the first new payment by UTC month cohort, showing what the same-month rule excludes.

    Referrals and payments are unioned into one timeline per transaction id, and a window finds each referral's
    next payment. A join would be many-to-many when several referrals share an id and its payment is duplicated.
    """
    exports = Exports(spark, source, REFERRALS, TRANSACTIONS)
    referrals = get_current_referrals(
        exports, "transaction_id", "referral_at"
    ).selectExpr("transaction_id", "referral_at AS at", "true AS is_referral", ROW_POS)
    payments = (
        exports.typed(TRANSACTIONS)
        .filter(isnotnull("transaction_id") & is_paid() & is_new_transaction())
        .selectExpr(
            "transaction_id", "transaction_at AS at", "false AS is_referral", ROW_POS
        )
    )
    # A payment sorts before referrals with the same timestamp, so it does not count as their conversion.
    timeline = with_window_measures(
        referrals.unionByName(payments).filter("at IS NOT NULL"),
        ["transaction_id"],
        ["at", "is_referral", ROW_POS],
        paid_at=reverse_cumulative("min", "if(is_referral, NULL, at)"),
    )
    months_to_convert = month_index("paid_at") - month_index("at")
    cohort_counts = (
        timeline.filter("is_referral")
        .select(month_of("at").alias("cohort_month"), months_to_convert.alias("took"))
        # Emit every referral at offset 0, so that row exists even if the cohort has no first-month conversions.
        .selectExpr(
            "cohort_month", "stack(2, 0, false, took, true) AS (months_after, converts)"
        )
        .filter("months_after IS NOT NULL")
        .groupBy("cohort_month", "months_after")
        .agg(
            expr("count_if(NOT converts) AS referrals"),
            expr("count_if(converts) AS converted"),
        )
    )
    cohort_size = "sum(referrals) OVER (PARTITION BY cohort_month)"
    running_total = (
        "sum(converted) OVER (PARTITION BY cohort_month ORDER BY months_after)"
    )
    return cohort_counts.selectExpr(
        "cohort_month",
        "months_after",
        f"{cohort_size} AS cohort_size",
        "converted",
        f"{running_total} / {cohort_size} AS cumulative_rate",
    )


def pending_referral_ageing(spark: SparkSession, source: Source) -> DataFrame:
    """Count pending referrals by club and age band, including how many are already paid (these pass validation).

    Age is relative to the latest referral instead of the current date, so reruns are deterministic.
    """
    exports = Exports(spark, source, REFERRALS, STATUSES, TRANSACTIONS, USERS)
    join_keys = ("transaction_id", "referrer_id")
    referrals, row_count = materialize_counted(
        get_current_referrals(
            exports, *join_keys, "referral_at", "user_referral_status_id"
        )
        .filter("referral_at IS NOT NULL")
        .drop("referral_id", "updated_at")
    )
    hot_keys = measure_distribution(referrals, join_keys, rows=row_count).hot

    pending_statuses = exports.typed(STATUSES, "id", "description").filter(
        label_is("description", PENDING)
    )
    pending = referrals.join(
        broadcast_if_small(pending_statuses),
        expr("user_referral_status_id = id"),
        "semi",
    )
    paid_ids = (
        exports.text(TRANSACTIONS)
        .filter(is_paid())
        .selectExpr("transaction_id", "true AS is_paid")
        .distinct()
    )
    users = latest_user(exports.typed(USERS, "id", "user_id", "homeclub"))
    referrer_clubs = users.selectExpr("user_id AS referrer_id", "homeclub")
    for join_key, lookup_df in zip(join_keys, (paid_ids, referrer_clubs)):
        pending = lookup_join(pending, lookup_df, join_key, hot=hot_keys[join_key])

    latest_referral_at = referrals.selectExpr("max(referral_at)").scalar()
    band_cases = " ".join(
        f"WHEN age <= {limit} THEN '{band}'" for band, limit in AGE_BANDS.items()
    )
    return (
        pending.withColumn("waited", micros_between("referral_at", latest_referral_at))
        .selectExpr("*", f"waited DIV {MICROS_PER_DAY} AS age")
        .groupBy(
            "homeclub", expr(f"CASE {band_cases} ELSE '{OLDEST_BAND}' END AS age_band")
        )
        .agg(
            expr("count(*) AS referrals"),
            expr("count(is_paid) AS already_paid"),
            expr("max(age) AS oldest_days"),
        )
    )


def approx_payment_lag_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 of the seconds from a referral to its earliest payment, per referral source."""
    exports = Exports(spark, source, REFERRALS, TRANSACTIONS)
    referrals = get_current_referrals(
        exports, "transaction_id", "referral_at", "referral_source"
    )
    payments = (
        exports.typed(
            TRANSACTIONS, "transaction_id", "transaction_status", "transaction_at"
        )
        .filter(is_paid())
        .groupBy("transaction_id")
        .agg(expr("min(transaction_at) AS paid_at"))
    )
    hot_keys = find_hot_keys(
        exports.text(REFERRALS, "transaction_id").dropna(), "transaction_id"
    )
    lags = (
        lookup_join(referrals, payments, "transaction_id", hot=hot_keys)
        .filter("referral_at IS NOT NULL AND paid_at IS NOT NULL")
        .withColumn(
            "seconds", micros_between("referral_at", "paid_at") / MICROS_PER_SECOND
        )
    )
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in LAG_PERCENTILES], _RANK_ACCURACY
    )
    return lags.groupBy(tidy("referral_source").alias("referral_source")).agg(
        expr("count(*) AS lag_count"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(LAG_PERCENTILES)
        ),
    )
