"""Validation results and reward days, aggregated by club, month and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc, expr

from vouchline.functions.labels import tidy
from vouchline.functions.times import month_of, month_or_unknown
from vouchline.operators.frames import create_literal_df
from vouchline.operators.reduction import drop_duplicate_rows, top_n_per_group
from vouchline.plans.report.enrichment import JOINED_ORDER_COLUMNS
from vouchline.plans.report.rules import failed_rules
from vouchline.plans.report.validation import (
    VERDICT_COLUMN,
    ValidationPipeline,
    verdicts,
)
from vouchline.sources.exports import Source

# SQL predicate on a report row for each funnel step.
FUNNEL_STEPS = {
    "referred": "true",
    "with_transaction": "has_transaction",
    "paid_new": "is_paid AND is_new_transaction",
    "successful": "is_paid AND is_new_transaction AND is_successful",
    "validly_rewarded": "valid_rewarded",
}


def reward_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Sum reward days per club and local month as earned, wrongly granted, owed or withheld.

    Days are owed when the missing reward grant is the referral's only validation failure.
    """
    category_sql = f"""CASE WHEN {VERDICT_COLUMN} THEN 'earned' WHEN reward_granted THEN 'wrongly_granted'
        WHEN failures = 1 THEN 'owed' ELSE 'withheld' END"""
    categories = ("earned", "wrongly_granted", "owed", "withheld")
    monthly_totals = (
        verdicts(spark, source)
        .filter("has_reward")
        .withColumns(
            {"month": month_or_unknown("local_referral_at"), "failures": failed_rules()}
        )
        .withColumn("account", expr(category_sql))
        .groupBy("referrer_homeclub", "month")
        .agg(
            *(
                expr(f"sum(if(account = '{name}', num_reward_days, 0)) AS {name}_days")
                for name in categories
            )
        )
    )
    # Each window partition has one row per month; "unknown" sorts after all numeric months.
    running_total = (
        "sum(wrongly_granted_days) OVER (PARTITION BY referrer_homeclub ORDER BY month)"
    )
    return monthly_totals.selectExpr("*", f"{running_total} AS wrongly_granted_to_date")


def validity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up validation results by month, club and source category; ``level`` 0 is the grand total."""
    dimensions = ("month", "referrer_homeclub", "referral_source_category")
    report = ValidationPipeline(spark, source).rows()
    report = report.withColumns(
        {
            "month": month_of("local_referral_at"),
            "referral_source_category": tidy("referral_source_category"),
        }
    )
    level_sql = " - ".join(
        [str(len(dimensions)), *(f"grouping({name})" for name in dimensions)]
    )
    # An all-null row affects no count, but ensures that an empty report still produces a grand total.
    placeholder_df = create_literal_df(spark, [{}], f"{VERDICT_COLUMN} boolean")
    return (
        report.select(*dimensions, "referrer_id", VERDICT_COLUMN)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            expr(f"{level_sql} AS level"),
            expr(f"count_if({VERDICT_COLUMN}) AS valid_count"),
            expr(f"count_if(NOT {VERDICT_COLUMN}) AS invalid_count"),
            expr(f"count({VERDICT_COLUMN}) AS total"),
            expr(
                f"try_divide(count_if(NOT {VERDICT_COLUMN}), count({VERDICT_COLUMN})) AS invalid_share"
            ),
            expr("count(DISTINCT referrer_id) AS referrers"),
        )
        .filter("total > 0 OR level = 0")
        .selectExpr("level", "* EXCEPT (level)")
    )


def source_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the referrals in each channel that reach each funnel step, from referral to valid reward."""
    channel_columns = ("referral_source", "referral_source_category")
    step_flags = (
        ValidationPipeline(spark, source)
        .rows()
        .filter("referral_id IS NOT NULL")
        .groupBy("referral_id", *(tidy(name).alias(name) for name in channel_columns))
        .agg(
            *(
                expr(f"bool_or({condition}) AS {step}")
                for step, condition in FUNNEL_STEPS.items()
            )
        )
    )
    return (
        step_flags.groupBy(*channel_columns)
        .agg(*(count_if(step).alias(step) for step in FUNNEL_STEPS))
        .selectExpr("*", "validly_rewarded / referred AS conversion")
    )


def top_referrers_by_club(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return the top referrers per club and month, ranked by validly earned reward days."""
    group_keys = ("referrer_homeclub", "month")
    valid_rewards = (
        verdicts(spark, source)
        .filter(
            "valid_rewarded AND referral_id IS NOT NULL AND referrer_homeclub IS NOT NULL"
        )
        .withColumn("month", month_of("local_referral_at"))
        .select(
            *JOINED_ORDER_COLUMNS,
            "referral_id",
            *group_keys,
            "referrer_id",
            "num_reward_days",
        )
    )
    totals = (
        drop_duplicate_rows(valid_rewards, ["referral_id"], JOINED_ORDER_COLUMNS)
        .groupBy(*group_keys, "referrer_id")
        .agg(expr("sum(num_reward_days) AS reward_days"), expr("count(*) AS referrals"))
    )
    ranked = top_n_per_group(
        totals,
        group_keys,
        [desc("reward_days"), desc("referrals"), "referrer_id"],
        places,
        "place",
    )
    return ranked.select(
        *group_keys, "place", "referrer_id", "reward_days", "referrals"
    )
