"""Time zone conversion and timestamp arithmetic.

Timestamps are stored as ``timestamp_ntz`` in UTC. These functions never use the session time zone, whose
daylight-saving gaps would shift some values by an hour.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    expr,
    lit,
    month,
    pmod,
    substring_index,
    when,
    year,
)

from vouchline.functions.columns import ColumnOrName, as_column, is_one_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Placeholder day or month for rows without a valid timestamp.
UNKNOWN_PERIOD = "unknown"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Legacy IANA names that the JVM does not list. Spark resolves all of them except ROC.
_UNLISTED_ZONES = ("ROC", "EST", "HST", "MST")


@cache
def zone_names() -> tuple[str, ...]:
    """Return the IANA time zone names, read from the JVM because it performs the conversions."""
    jvm_zone_ids = (
        getattr(SparkSession.active()._jvm, "java.time.ZoneId")
        .getAvailableZoneIds()
        .toString()
    )
    names = (
        name
        for name in jvm_zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    )
    return tuple(sorted({*names, *_UNLISTED_ZONES}))


def is_known_zone(zone: ColumnOrName) -> Column:
    """Check whether the value exactly matches an IANA zone name. Offsets and whitespace-padded names do not match."""
    return is_one_of(zone, zone_names())


def known_zone(zone: ColumnOrName) -> Column:
    """Return a name that Spark can resolve for the zone, or null if the zone is unknown."""
    return when(as_column(zone) == "ROC", "Asia/Taipei").when(
        is_known_zone(zone), as_column(zone)
    )


def coalesce_timezone(*zones: ColumnOrName) -> Column:
    """Return the first non-null zone, even if it is not a known zone name."""
    return coalesce(*map(as_column, zones))


def to_local_time_unchecked(instant: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert UTC to local time in a zone validated by ``known_zone``, so several conversions can share one check."""
    return convert_timezone(lit("Z"), as_column(zone), as_column(instant))


def to_local_time(instant: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert UTC to local time in each row's zone. Return null if the zone is missing or unknown."""
    return to_local_time_unchecked(instant, known_zone(zone))


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def month_of(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(as_column(time).cast("date").cast("string"), "-", 2)


def month_or_unknown(time: ColumnOrName) -> Column:
    return coalesce(month_of(time), lit(UNKNOWN_PERIOD))


def month_index(time: ColumnOrName) -> Column:
    """Return a sequential month number, so that consecutive calendar months differ by one."""
    date_col = as_column(time).cast("date")
    return year(date_col) * 12 + month(date_col)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch_micros(instant: ColumnOrName) -> Column:
    return micros_between(expr(_EPOCH), instant)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def period_start(instant: ColumnOrName, length_micros: int) -> Column:
    """Return the start of the UTC-aligned tumbling window containing ``instant``, in epoch microseconds."""
    micros = epoch_micros(instant)
    return micros - pmod(micros, lit(length_micros))
