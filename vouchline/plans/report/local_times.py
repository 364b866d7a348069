"""Diagnostics for the report's local times: blank timestamps, and verdicts that depend on the time zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from vouchline.functions.times import to_local_time_unchecked
from vouchline.plans.report import rules
from vouchline.plans.report.validation import (
    REPORT_TIME_ZONE_COLUMNS,
    VERDICT_COLUMN,
    ReportOptions,
    ValidationPipeline,
    verdicts,
)
from vouchline.schema import ROW_POS
from vouchline.sources.exports import Source
from vouchline.workspace import materialize


def timezone_fallback_times(spark: SparkSession, source: Source) -> DataFrame:
    """Fill in the report's blank local times by falling back to the payment's or lead's time zone."""
    zone_source_expr = """CASE WHEN timezone_referrer IS NOT NULL THEN 'referrer'
        WHEN timezone_transaction IS NOT NULL THEN 'transaction'
        WHEN timezone_lead IS NOT NULL THEN 'lead' END AS zone_source"""
    return ValidationPipeline(
        spark, source, ReportOptions(zone_fallback=True)
    ).numbered(
        expr(zone_source_expr),
        "zone_name",
        *(
            expr(f"local_{time_column} AS {time_column}")
            for time_column in REPORT_TIME_ZONE_COLUMNS
        ),
    )


def blank_time_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Count blank values in the report's four timestamp columns by cause, to help prioritize upstream data fixes.

    The first matching cause is used: ``no_instant``, ``unknown_zone``, ``no_referrer`` (null referrer id),
    ``unknown_referrer`` (not in the user history), or ``no_zone`` (the referrer has no time zone).
    """
    raw_zone_exprs = dict.fromkeys(REPORT_TIME_ZONE_COLUMNS, "zone_name") | {
        "transaction_at": "coalesce(timezone_transaction, zone_name)"
    }
    cause_exprs = (
        f"""CASE WHEN {time_column} IS NULL THEN 'no_instant' WHEN {valid_zone_column} IS NOT NULL THEN NULL
            WHEN {raw_zone_exprs[time_column]} IS NOT NULL THEN 'unknown_zone' WHEN referrer_id IS NULL THEN 'no_referrer'
            WHEN user_log_pos IS NULL THEN 'unknown_referrer' ELSE 'no_zone' END AS {time_column}"""
        for time_column, valid_zone_column in REPORT_TIME_ZONE_COLUMNS.items()
    )
    return (
        verdicts(spark, source)
        .selectExpr(VERDICT_COLUMN, *cause_exprs)
        .unpivot(VERDICT_COLUMN, list(REPORT_TIME_ZONE_COLUMNS), "column_name", "cause")
        .filter("cause IS NOT NULL")
        .groupBy("column_name", "cause")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if(NOT {VERDICT_COLUMN}) AS invalid_rows"),
        )
    )


def month_boundary_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rewarded referrals whose verdict depends on the time zone used for the same-month rule.

    The report uses the referrer's time zone for the referral and the club's for the payment. These rows pass the
    other eight rules, and their verdict would change if both timestamps used one of those zones or UTC.
    """
    verdicts_by_zone = {
        "valid_in_referrer_zone": rules.same_month(
            transaction_at=to_local_time_unchecked("transaction_at", "referral_zone")
        ),
        "valid_in_club_zone": rules.same_month(
            referral_at=to_local_time_unchecked("referral_at", "transaction_zone")
        ),
        "valid_in_utc": rules.same_month(
            to_date("transaction_at"), to_date("referral_at")
        ),
    }
    output_columns = (
        ROW_POS,
        "referral_id",
        "referral_at",
        "transaction_at",
        "num_reward_days",
        VERDICT_COLUMN,
    )
    local_time_columns = (
        "referral_zone",
        "transaction_zone",
        "local_referral_at",
        "local_transaction_at",
    )
    # Materialize so that Spark does not inline every rule and time zone conversion repeatedly into the final filter.
    candidates_df = materialize(
        verdicts(spark, source)
        .filter(rules.all_rules_pass_except("same_month"))
        .select(*output_columns, *local_time_columns)
    )
    return (
        candidates_df.filter("local_transaction_at IS NOT NULL")
        .withColumns(verdicts_by_zone)
        .filter(
            " OR ".join(f"{column} <> {VERDICT_COLUMN}" for column in verdicts_by_zone)
        )
        .select(*output_columns, *verdicts_by_zone)
    )
