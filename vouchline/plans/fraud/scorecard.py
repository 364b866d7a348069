"""Break down invalid referrals by failed rule and by referrer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.operators.frames import create_literal_df
from vouchline.operators.joins import skew_aware_join
from vouchline.operators.numbering import add_surrogate_key
from vouchline.plans.report.rules import REWARD_RULES, failed_rules
from vouchline.plans.report.validation import VERDICT_COLUMN, verdicts
from vouchline.sources.exports import Source
from vouchline.workspace import materialize_counted


def rule_failure_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each rule fails on invalid rows, and how often it is the only failing rule."""
    failures_df = (
        verdicts(spark, source)
        .withColumn("is_sole", failed_rules() == 1)
        .unpivot(
            ["referrer_id", "num_reward_days", "is_sole", VERDICT_COLUMN],
            list(REWARD_RULES),
            "rule_name",
            "holds",
        )
        .filter(f"NOT greatest(holds, {VERDICT_COLUMN})")
        .groupBy("rule_name")
        .agg(
            expr("count(*) AS failed_rows"),
            expr("count_if(is_sole) AS sole_rows"),
            expr("sum(num_reward_days) AS failed_days"),
            expr("sum(if(is_sole, num_reward_days, 0)) AS sole_days"),
            expr("count(DISTINCT referrer_id) AS referrers"),
        )
    )
    rule_names_df = create_literal_df(
        spark, [{"rule_name": name} for name in REWARD_RULES], "rule_name string"
    )
    return rule_names_df.join(failures_df, "rule_name", "left").fillna(0)


def referrer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all referrers for fraud review by invalid row count, then by invalid reward days."""
    scorecards_df, row_count = materialize_counted(
        verdicts(spark, source)
        .filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id", "referrer_homeclub")
        .agg(
            expr("count(*) AS report_rows"),
            expr(f"count_if(NOT {VERDICT_COLUMN}) AS invalid_rows"),
            expr(f"count_if(NOT {VERDICT_COLUMN}) / count(*) AS invalid_share"),
            expr("count(DISTINCT referral_id) AS referrals"),
            expr("count(DISTINCT referee_phone) AS referee_phones"),
            expr(
                f"coalesce(sum(if({VERDICT_COLUMN}, num_reward_days, 0)), 0) AS valid_days"
            ),
            expr(
                f"coalesce(sum(if({VERDICT_COLUMN}, 0, num_reward_days)), 0) AS invalid_days"
            ),
        )
    )
    # Tied referrers share a rank, so only the distinct scores need to be sorted.
    score_columns = ("invalid_rows", "invalid_days")
    score_counts_df = (
        scorecards_df.groupBy(*score_columns)
        .count()
        .selectExpr("*", *(f"-{name} AS falling_{name}" for name in score_columns))
    )
    ranks_df = add_surrogate_key(
        score_counts_df,
        [f"falling_{name}" for name in score_columns],
        "review_rank",
        weight="count",
    )
    return skew_aware_join(
        scorecards_df,
        ranks_df.select(*score_columns, "review_rank"),
        score_columns,
        "referrer_id",
        row_count,
    )
