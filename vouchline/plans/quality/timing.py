"""Audits of late-arriving rows and of time zones that would shift or null the report's timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, upper

from vouchline.functions.labels import strip
from vouchline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    is_known_zone,
    micros_between,
)
from vouchline.operators.frames import union_all
from vouchline.operators.windows import with_window_measures, cumulative
from vouchline.schema import LEADS, REFERRALS, REWARD_LOGS, ROW_POS, TRANSACTIONS, USERS
from vouchline.sources.exports import Exports, Source

CLUB_ZONE_COLUMNS = {
    USERS: ("homeclub", "timezone_homeclub"),
    TRANSACTIONS: ("transaction_location", "timezone_transaction"),
    LEADS: ("preferred_location", "timezone_location"),
}

EVENT_TIME_COLUMNS = {
    REFERRALS: "referral_at",
    REWARD_LOGS: "created_at",
    TRANSACTIONS: "transaction_at",
}

# Inclusive upper bound of each lateness band, in microseconds.
LATENESS_BANDS = {
    "in_order": 0,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def club_timezone_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows whose time zone is missing, unknown or different from their club's most common valid zone."""
    exports = Exports(spark, source, *CLUB_ZONE_COLUMNS)
    club_zones = union_all(
        exports.text(table, club_col, zone_col).selectExpr(
            f"{club_col} AS spelling", f"{zone_col} AS zone_name"
        )
        for table, (club_col, zone_col) in CLUB_ZONE_COLUMNS.items()
    )
    # Aggregate first so that only the distinct club name spellings need normalizing.
    spelling_counts = (
        club_zones.filter("spelling IS NOT NULL")
        .groupBy("spelling", "zone_name")
        .count()
    )
    zone_counts = (
        spelling_counts.groupBy(upper(strip("spelling")).alias("club"), "zone_name")
        .agg(expr("sum(count) AS row_count"))
        .withColumn("is_known", is_known_zone("zone_name"))
    )
    club_stats = zone_counts.groupBy("club").agg(
        expr(
            "min_by(zone_name, struct(-row_count, zone_name)) FILTER (WHERE is_known) AS usual_zone"
        ),
        expr("sum(row_count) AS club_rows"),
    )
    problem_sql = "CASE WHEN zone_name IS NULL THEN 'missing' WHEN is_known THEN 'conflict' ELSE 'unknown' END"
    return (
        zone_counts.join(club_stats, "club")
        .filter("(zone_name = usual_zone) IS NOT TRUE")
        .selectExpr(
            "club",
            "zone_name",
            f"{problem_sql} AS problem",
            "usual_zone",
            "row_count",
            "club_rows",
        )
    )


def late_arrival_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows by how far they lag the maximum event time seen so far, to help choose a watermark delay."""
    exports = Exports(spark, source, *EVENT_TIME_COLUMNS)
    events = union_all(
        exports.typed(table, time_col).selectExpr(
            f"'{table}' AS table_name", ROW_POS, f"{time_col} AS event_at"
        )
        for table, time_col in EVENT_TIME_COLUMNS.items()
    )
    band_cases = " ".join(
        f"WHEN lateness <= {limit} THEN '{band}'"
        for band, limit in LATENESS_BANDS.items()
    )
    return (
        with_window_measures(
            events, ["table_name"], [ROW_POS], latest_seen=cumulative("max", "event_at")
        )
        .withColumn("lateness", micros_between("event_at", "latest_seen"))
        .groupBy(
            "table_name",
            expr(
                f"CASE WHEN lateness IS NULL THEN 'no_time' {band_cases} ELSE 'longer' END AS band"
            ),
        )
        .agg(
            expr("count(*) AS row_count"),
            expr(f"max(lateness) DIV {MICROS_PER_SECOND} AS max_late_seconds"),
        )
    )
