"""Lenient parsers for raw string columns. Each value is parsed independently, and invalid values become null.

Every cast is guarded by a regex. Spark's own casts accept more than the exports allow (``yes`` as a boolean,
``10:15:00`` as a timestamp on the current date), and reject other input by throwing an exception per row.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    try_make_timestamp_ntz,
    when,
)

from vouchline.functions.columns import ColumnOrName, as_column, is_one_of
from vouchline.schema import ColumnKind

# Null markers that databases, spreadsheets and pandas write to CSV files.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
# Limit the exponent length because Spark computes the full power before it detects an overflow.
_NUMERIC_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})? *+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-[01]\d-[0-3]\d"
_TIME_PATTERN = r"[T ][0-2]\d:[0-5]\d:[0-5]\d(?:\.\d++)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_FORMAT_FIELD_PATTERNS = {"yyyy": r"(\d{4})"} | {
    unit * min_digits: rf"(\d{{{min_digits},2}})"
    for unit in "MdHms"
    for min_digits in (1, 2)
}


def missing_to_null(
    text: ColumnOrName, tokens: Iterable[str] = MISSING_TOKENS
) -> Column:
    """Replace exact matches of ``tokens`` with null. Variants such as ``Null`` and `` null`` are preserved."""
    return when(~is_one_of(text, tokens), as_column(text))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Surrounding whitespace is not allowed."""
    lowercased = lower(as_column(text))
    return when(lowercased == "false", False).when(lowercased == "true", True)


def parse_numeric(text: ColumnOrName) -> Column:
    """Parse a whole number that fits in 64 bits, such as ``7``, ``007``, ``+7``, ``7.0`` or ``7e0``."""
    text = as_column(text)
    rounded = text.try_cast("decimal(38,0)")
    # Rounding is lossless if and only if the significant digits are unchanged.
    digits_before = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    digits_after = btrim(rounded.cast("string"), lit("-0"))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_NUMERIC_PATTERN) & (digits_before == digits_after),
        rounded.try_cast("long"),
    )


def parse_date(text: ColumnOrName, layout: str | None = None) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, falling back to ``layout`` (see ``parse_with_format``)."""
    text = as_column(text)
    iso_date = when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
    return (
        coalesce(iso_date, parse_with_format(text, layout).cast("date"))
        if layout
        else iso_date
    )


def parse_utc_timestamp(text: ColumnOrName, layout: str | None = None) -> Column:
    """Parse an ISO-8601 timestamp, falling back to ``layout``, as a UTC ``timestamp_ntz``.

    The result is independent of the session time zone. A date without a time is read as midnight, a time without
    an offset as UTC, and fractional seconds are truncated to microseconds.
    """
    text = as_column(text)
    local_timestamp = regexp_replace(text, rf"{_OFFSET_PATTERN}\z", "").try_cast(
        "timestamp_ntz"
    )
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    utc_timestamp = when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z"),
        text.try_cast("timestamp_ntz"),
    ).when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        local_timestamp - offset,
    )
    return (
        coalesce(utc_timestamp, parse_with_format(text, layout))
        if layout
        else utc_timestamp
    )


def parse_with_format(text: ColumnOrName, layout: str) -> Column:
    """A real wall-clock time whose whole text fits a layout such as ``M/d/yyyy`` or ``dd/MM/yyyy HH:mm``.

    ``yyyy`` is four digits. ``M``, ``d``, ``H``, ``m`` and ``s`` are one or two, and exactly two when doubled. Spark's
    own patterns are not used, as they fail the job on text that older versions would have read.
    """
    segments = [match[0] for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", layout)]
    tokens = [segment for segment in segments if re.match("[A-Za-z]", segment)]
    units = [token[0] for token in tokens]
    if not (
        _FORMAT_FIELD_PATTERNS.keys() >= set(tokens)
        and len(set(units)) == len(units)
        and set("yMd") <= set(units)
    ):
        raise ValueError(
            f"A layout has yyyy, M and d, may have H, m and s, and has no other letters: {layout!r}"
        )
    pattern = (
        r"\A"
        + "".join(
            _FORMAT_FIELD_PATTERNS.get(segment, re.escape(segment))
            for segment in segments
        )
        + r"\z"
    )
    text = as_column(text)
    year, month, day, hour, minute, second = (
        (
            regexp_extract(text, pattern, units.index(unit) + 1).try_cast("int")
            if unit in units
            else lit(0)
        )
        for unit in "yMdHms"
    )
    is_valid = text.rlike(pattern) & (year > 0) & (second < 60)
    return when(
        is_valid, try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )


def nullable_int(value: ColumnOrName) -> Column:
    """Cast to a 64-bit integer, so that the value prints as ``10`` rather than ``10.0``. Null if the cast fails."""
    return as_column(value).try_cast("long")


def extract_int(text: ColumnOrName) -> Column:
    """Extract the first run of digits as an integer, ignoring sign, fraction and unit: ``-2.5 days`` gives 2."""
    return nullable_int(regexp_substr(as_column(text), lit("[0-9]+")))


PARSERS: dict[ColumnKind, Callable[..., Column]] = {
    ColumnKind.FLAG: parse_boolean,
    ColumnKind.NUMBER: parse_numeric,
    ColumnKind.DATE: parse_date,
    ColumnKind.INSTANT: parse_utc_timestamp,
}
