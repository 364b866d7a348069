"""Programme reach: approximate distinct counts of referees and referrers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, expr, to_date

from vouchline.operators.sketches import distinct_estimate, distinct_sketch
from vouchline.schema import REFERRALS
from vouchline.sources.exports import Exports, Source


def approx_referee_reach(
    spark: SparkSession, source: Source, window_days: int = 30
) -> DataFrame:
    """Estimate distinct referee phones and referrers over the trailing ``window_days`` for each UTC day.

    Rows are pre-aggregated into daily sketches, so only the sketches are exploded across the rolling windows.
    """
    referrals = Exports(spark, source, REFERRALS).typed(
        REFERRALS, "referral_at", "referee_phone", "referrer_id"
    )
    daily_sketches = referrals.groupBy(to_date("referral_at").alias("day")).agg(
        expr("count(referral_at) AS rows"),
        distinct_sketch("referee_phone").alias("referees"),
        distinct_sketch("referrer_id").alias("referrers"),
    )
    return (
        daily_sketches.filter("rows > 0")
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS days_later")
        .groupBy(date_add("day", "days_later").alias("referral_day"))
        .agg(
            expr("min(days_later) = 0 AS has_rows"),
            expr("sum(rows) AS window_rows"),
            distinct_estimate("referees").alias("approx_referees"),
            distinct_estimate("referrers").alias("approx_referrers"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )
