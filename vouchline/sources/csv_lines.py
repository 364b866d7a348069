"""Parse CSV files supplied as a DataFrame of lines, where each file has its own header.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. This module validates
every line instead: a field must either contain no double quotes or be fully enclosed in them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from vouchline.functions.columns import ColumnOrName, as_column
from vouchline.operators.joins import skew_aware_join
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.schema import ROW_POS

# Parse outcomes for a line. ``SHORT`` means fewer fields than the header and ``TOO_LONG`` means more.
HEADER = "header"
EMPTY = "empty"
BAD_QUOTES = "bad_quotes"
TOO_LONG = "too_long"
SHORT = "short"
OK = "ok"

# Possessive quantifiers avoid backtracking and stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"))
    # Strip the enclosing quotes and unescape doubled quotes.
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"), unquoted
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse the first line of each ``file_name`` into a ``header`` array, stripping any byte-order mark."""
    first_lines = drop_duplicate_rows(
        lines.select(ROW_POS, "file_name", "line_text"), ["file_name"]
    )
    column_names = split(regexp_replace("line_text", r"\A\x{FEFF}", ""), ",")
    return first_lines.select(
        "file_name", col(ROW_POS).alias("header_pos"), column_names.alias("header")
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``fields`` and ``outcome`` to each line, plus any extra columns on its ``parse_file_headers`` row."""
    header_info = headers.withColumn("header_size", array_size("header")).drop("header")
    outcome = f"""CASE WHEN {ROW_POS} = header_pos THEN '{HEADER}'
        WHEN line_text = '' THEN '{EMPTY}'
        WHEN fields IS NULL THEN '{BAD_QUOTES}'
        WHEN array_size(fields) > header_size THEN '{TOO_LONG}'
        WHEN array_size(fields) < header_size THEN '{SHORT}'
        ELSE '{OK}' END AS outcome"""
    joined = skew_aware_join(lines, header_info, "file_name")
    return joined.withColumn("fields", split_fields("line_text")).selectExpr(
        "*", outcome
    )
