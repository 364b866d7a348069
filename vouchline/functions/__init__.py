"""Scalar functions. Each takes columns or column names and returns a built-in Spark expression."""

from vouchline.functions.labels import label_is, strip, strip_or_empty, tidy, title_case
from vouchline.functions.parsing import (
    extract_int,
    missing_to_null,
    nullable_int,
    parse_boolean,
    parse_date,
    parse_numeric,
    parse_utc_timestamp,
)
from vouchline.functions.times import (
    coalesce_timezone,
    format_timestamp,
    is_known_zone,
    micros_between,
    month_of,
    to_local_time,
)

__all__ = [
    "coalesce_timezone",
    "extract_int",
    "format_timestamp",
    "is_known_zone",
    "label_is",
    "micros_between",
    "missing_to_null",
    "month_of",
    "nullable_int",
    "parse_boolean",
    "parse_date",
    "parse_numeric",
    "parse_utc_timestamp",
    "strip",
    "strip_or_empty",
    "tidy",
    "title_case",
    "to_local_time",
]
