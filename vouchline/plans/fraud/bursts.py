"""Velocity checks for referrers with suspiciously high referral rates."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.times import MICROS_PER_DAY
from vouchline.operators.trailing import count_in_trailing_window
from vouchline.plans.current import get_current_referrals
from vouchline.schema import REFERRALS
from vouchline.sources.exports import Exports, Source


def referral_bursts(
    spark: SparkSession, source: Source, min_referrals: int = 10
) -> DataFrame:
    """Flag each referral whose referrer made at least ``min_referrals`` referrals in the trailing 24-hour window."""
    referrals_df = get_current_referrals(
        Exports(spark, source, REFERRALS), "referrer_id", "referral_at", "referee_phone"
    )
    window_counts_df = count_in_trailing_window(
        referrals_df.filter("referrer_id IS NOT NULL AND referral_at IS NOT NULL"),
        row_id="referral_id",
        key="referrer_id",
        time="referral_at",
        value="referee_phone",
        span_micros=MICROS_PER_DAY,
    )
    return window_counts_df.filter(
        f"window_rows >= {min_referrals}"
    ).withColumnsRenamed(
        {"window_rows": "window_referrals", "window_values": "window_phones"}
    )
