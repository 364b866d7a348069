"""Diagnostic views that explain each report row and measure the impact of the optional rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.functions.labels import tidy
from vouchline.functions.times import micros_between
from vouchline.operators.joins import null_safe_join
from vouchline.operators.reduction import top_n_per_group
from vouchline.plans.report import rules
from vouchline.plans.report.validation import (
    REPORT_ID,
    VERDICT_COLUMN,
    ReportOptions,
    ValidationPipeline,
    apply_validation_rules,
)
from vouchline.sources.exports import Source
from vouchline.workspace import materialize

_ENRICHED_COLUMNS = (
    "row_pos",
    "referral_id",
    "referral_source",
    "referral_at",
    "referrer_id",
    "referee_id",
    "transaction_id",
    "referral_status",
    "num_reward_days",
    "transaction_status",
    "transaction_type",
    "transaction_at",
    "timezone_transaction",
    "is_reward_granted",
    "reward_granted_at",
    "referrer_homeclub",
    "timezone_referrer",
    "referrer_membership_expired",
    "referrer_is_deleted",
    "lead_source_category",
    "timezone_lead",
)


def enriched_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide, typed fact table behind the report, with UTC timestamps and raw time zones and labels."""
    return ValidationPipeline(spark, source).gathered.selectExpr(*_ENRICHED_COLUMNS)


def referral_rule_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nine rule flags and the two validity flags behind each verdict."""
    pipeline = ValidationPipeline(spark, source, with_leads=False)
    return pipeline.numbered(
        "referral_id", *rules.REWARD_RULES, "valid_rewarded", "valid_unrewarded"
    )


def transaction_after_referral(spark: SparkSession, source: Source) -> DataFrame:
    """Return the UTC lag from referral to payment, and the verdict if rewards required a positive lag."""
    return ValidationPipeline(spark, source, with_leads=False).numbered(
        "referral_id",
        micros_between("referral_at", "transaction_at").alias("lag_micros"),
        rules.transaction_after_referral().alias("is_after"),
        VERDICT_COLUMN,
        rules.business_logic_valid(payment_after_referral=True).alias(
            "valid_with_order"
        ),
    )


def violation_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the five fraud patterns on every report row. The default verdict does not catch two of them."""
    return ValidationPipeline(spark, source, with_leads=False).numbered(
        "referral_id",
        *(
            expr(f"{pattern} AS {name}")
            for name, pattern in rules.FRAUD_PATTERNS.items()
        ),
        rules.business_logic_valid(fraud_patterns=True).alias("is_strictly_valid"),
    )


def rule_option_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the verdicts that each optional rule would change if enabled."""
    baseline_df = (
        ValidationPipeline(spark, source)
        .rows()
        .withColumns(
            {
                "before": col(VERDICT_COLUMN),
                "with_order": rules.business_logic_valid(payment_after_referral=True),
                "with_patterns": rules.business_logic_valid(fraud_patterns=True),
            }
        )
    )
    zone_fallback_df = apply_validation_rules(
        baseline_df, ReportOptions(zone_fallback=True)
    ).withColumns(
        {
            "with_zone_fallback": col(VERDICT_COLUMN),
            "with_all": rules.business_logic_valid(
                payment_after_referral=True, fraud_patterns=True
            ),
        }
    )
    impact_exprs = (
        f"""struct('{option}' AS option_name,
            count_if(before AND with_{option}) AS stay_valid,
            count_if(NOT before AND NOT with_{option}) AS stay_invalid,
            count_if(NOT before AND with_{option}) AS become_valid,
            count_if(before AND NOT with_{option}) AS become_invalid)"""
        for option in ("order", "patterns", "zone_fallback", "all")
    )
    return zone_fallback_df.selectExpr(
        f"array({', '.join(impact_exprs)}) AS impacts"
    ).selectExpr("inline(impacts)")


def review_sample(
    spark: SparkSession, source: Source, rows_per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample of report rows, stratified by verdict and status, for manual review.

    Rows are ranked by the SHA-256 digest of their id, so the same report always yields the same sample.
    """
    stratum_columns = (VERDICT_COLUMN, "referral_status")
    detail_columns = ("referral_id", "referrer_id", "num_reward_days")
    pipeline = ValidationPipeline(spark, source, with_leads=False)
    report_df = materialize(
        pipeline.numbered(
            VERDICT_COLUMN,
            tidy("referral_status").alias("referral_status"),
            *detail_columns,
        )
    )

    digest = expr(f"sha2(string({REPORT_ID}), 256)")
    sample_df = top_n_per_group(
        report_df, stratum_columns, [digest], rows_per_stratum, "sample_rank"
    )
    stratum_sizes_df = report_df.groupBy(*stratum_columns).agg(
        expr("count(*) AS stratum_rows")
    )
    return null_safe_join(sample_df, stratum_sizes_df, stratum_columns, "inner").select(
        REPORT_ID, *stratum_columns, "sample_rank", "stratum_rows", *detail_columns
    )
