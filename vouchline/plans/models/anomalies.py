"""Anomaly detection for referrers, including those whose individual referrals pass every validation rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ln, try_divide, when

from vouchline.functions.times import MICROS_PER_HOUR, period_start
from vouchline.operators.joins import skew_aware_join
from vouchline.operators.reduction import latest_per_key
from vouchline.plans.current import get_reward_decisions
from vouchline.plans.report.enrichment import JOINED_ORDER_COLUMNS
from vouchline.plans.report.validation import VERDICT_COLUMN, verdicts
from vouchline.schema import EXPORT_SCHEMAS, LEADS
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize, materialize_counted

# Maps each signal to a SQL aggregate that counts a referrer's matching referrals.
ANOMALY_SIGNALS = {
    # Created in the same hour as another referral by the same referrer.
    "rapid": "count(hour) - count(DISTINCT hour)",
    # Created between 00:00 and 05:00 local time.
    "night": "count_if(hour(local_referral_at) < 5)",
    # The referee's phone number also appears on another referral, from any referrer.
    "reused_phone": "count(is_reused)",
    # The reward was granted twice, or refused after a grant.
    "irregular_grant": "count(is_irregular)",
}

# Legitimate referrers also vary, so the sample-size weight saturates at about this many referrals.
# Otherwise the highest-volume account would rank first on even a tiny deviation.
_SATURATION = 30


def referrer_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score per referrer from referral timing, phone reuse and reward grant history.

    Each signal contributes the log-likelihood ratio of the referrer's rate against the baseline rate, if it
    exceeds the baseline. A score of 0 means no anomaly, and ``main_sign`` is the largest contributor. Verdicts
    do not affect the score, so a high score with a low ``invalid_share`` indicates behaviour the rules miss.
    """
    exports = Exports(
        spark, source, *(name for name in EXPORT_SCHEMAS if name != LEADS)
    )
    detail_columns = (
        "referrer_id",
        "referee_phone",
        "referral_at",
        "local_referral_at",
        VERDICT_COLUMN,
    )
    verdicts_df = verdicts(spark, exports.tables).select(
        "referral_id", "updated_at", *JOINED_ORDER_COLUMNS, *detail_columns
    )
    latest_df = latest_per_key(
        verdicts_df.filter("referral_id IS NOT NULL"),
        ["referral_id"],
        ["updated_at"],
        JOINED_ORDER_COLUMNS,
    )
    referrals, referral_count = materialize_counted(
        latest_df.select("referral_id", *detail_columns).join(
            _find_irregular_grants(exports), "referral_id", "left"
        )
    )

    duplicate_phones = referrals.groupBy("referee_phone").count().filter("count > 1")
    reuse_flags = duplicate_phones.selectExpr("referee_phone", "true AS is_reused")
    referrer_stats = materialize(
        skew_aware_join(
            referrals, reuse_flags, "referee_phone", "referral_id", referral_count
        )
        .filter("referrer_id IS NOT NULL")
        .withColumn("hour", period_start("referral_at", MICROS_PER_HOUR))
        .groupBy("referrer_id")
        .agg(
            expr("count(*) AS referrals"),
            expr(f"avg(int(NOT {VERDICT_COLUMN})) AS invalid_share"),
            *(
                expr(f"({count_expr}) / count(*) AS {signal}_share")
                for signal, count_expr in ANOMALY_SIGNALS.items()
            ),
        )
    )
    # Weight all referrers equally so that one high-volume account cannot dominate the baseline.
    baseline_rates = referrer_stats.selectExpr(
        *(f"coalesce(avg({signal}_share), 0)" for signal in ANOMALY_SIGNALS)
    ).first()
    signal_scores = {
        signal: _signal_score(col(f"{signal}_share"), rate)
        for signal, rate in zip(ANOMALY_SIGNALS, baseline_rates)
    }
    top_signal_expr = f"greatest({', '.join(f'struct({signal} AS weight, {signal!r} AS sign)' for signal in ANOMALY_SIGNALS)})"
    return referrer_stats.withColumns(signal_scores).selectExpr(
        *referrer_stats.columns,
        f"{' + '.join(ANOMALY_SIGNALS)} AS anomaly_score",
        f"if({top_signal_expr}.weight > 0, {top_signal_expr}.sign, NULL) AS main_sign",
    )


def _signal_score(rate: Column, baseline_rate: float) -> Column:
    def kl_term(observed: Column, expected: float) -> Column:
        return when(
            observed > 0, observed * ln(try_divide(observed, lit(expected)))
        ).otherwise(0.0)

    kl_divergence = kl_term(rate, baseline_rate) + kl_term(1 - rate, 1 - baseline_rate)
    weight = expr(f"referrals / (1 + referrals / {_SATURATION})")
    return when(rate > baseline_rate, weight * F.abs(kl_divergence)).otherwise(0.0)


def _find_irregular_grants(exports: Exports) -> DataFrame:
    decision_times = (
        get_reward_decisions(exports)
        .groupBy(expr("user_referral_id AS referral_id"))
        .agg(
            expr("min(created_at) FILTER (WHERE is_reward_granted) AS first_grant"),
            expr("max(created_at) FILTER (WHERE is_reward_granted) AS last_grant"),
            expr(
                "max(created_at) FILTER (WHERE NOT is_reward_granted) AS last_refusal"
            ),
        )
    )
    irregular_grants = decision_times.filter(
        "last_grant > first_grant OR last_refusal >= first_grant"
    )
    return irregular_grants.selectExpr("referral_id", "true AS is_irregular")
