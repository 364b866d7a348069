"""Parse lines of text into CSV records using Spark expressions and window functions.

A quote starts a quoted section only at the beginning of a field. Inside it, commas and line endings are literal, a
doubled quote is an escaped quote, and a lone quote ends the section but not the field. Outside it, empty and space-only
lines are skipped. Input lines exclude the line feed but retain any carriage return, so LF and CRLF can be mixed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    instr,
    isnull,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from vouchline.operators.windows import (
    with_window_measures,
    reverse_cumulative,
    cumulative,
)
from vouchline.schema import ROW_POS
from vouchline.workspace import materialize

# Possessive quantifiers avoid backtracking and stack overflows on long lines.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_STRICT_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_STRICT_LINE_PATTERN = rf"\A{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\r?\z"


def is_blank(line: Column) -> Column:
    return ltrim(line).isin("", "\r")


def is_plain(line: Column) -> Column:
    """Return whether all CSV readers parse the line alike: quotes enclose whole fields, no stray control characters."""
    has_valid_quotes = ~line.contains('"') | line.rlike(_STRICT_LINE_PATTERN)
    has_no_embedded_cr = ~line.contains("\r") | (instr(line, "\r") == length(line))
    return (
        has_valid_quotes
        & has_no_embedded_cr
        & (line.contains(",") | line.rlike(r"[^\x00-\x20]"))
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends inside a quoted section, assuming it starts outside one."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def field_count(record: Column) -> Column:
    without_quoted_text = regexp_replace(
        record, f'(?<![^,])"{_QUOTED_TEXT_PATTERN}"', ""
    )
    stripped = when(record.contains('"'), without_quoted_text).otherwise(record)
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def fields(record: Column) -> Column:
    """Split a complete record into unquoted fields."""

    def unquote_field(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    return transform(
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")), unquote_field
    )


def assemble_records(lines: DataFrame, multiline: bool = True) -> DataFrame:
    """Parse lines (``file_name``, ``row_pos``, ``line``) into records (``file_name``, ``row_pos``, ``fields``).

    The result is materialized. ``fields`` is null for the lines of a record whose quote is never closed or, if
    ``multiline`` is False, is not closed on the same line. Lines are grouped per record, so no file has to be
    processed by a single task.
    """
    line = col("line")
    if multiline:
        lines_with_ends = _with_record_ends(materialize(lines))
        record_text = array_join(
            sort_array(collect_list(struct(ROW_POS, "line")))["line"], "\n"
        )
        lines = lines_with_ends.groupBy(
            "file_name", coalesce("record_end", ROW_POS).alias(ROW_POS)
        ).agg(record_text.alias("line"), isnull(F.max("record_end")).alias("is_open"))
    else:
        lines = lines.withColumn("is_open", ends_inside_quotes(line))
    parsed_fields = when(~col("is_open"), fields(line)).alias("fields")
    return materialize(
        lines.filter(~is_blank(line)).select("file_name", ROW_POS, parsed_fields)
    )


def _with_record_ends(lines: DataFrame) -> DataFrame:
    """Add ``record_end``, the position of the last line of each line's record, or null if the record never ends.

    Each line either preserves the quote state, toggles it, or sets it regardless of the previous state. The state after
    a line is therefore the most recently set state, inverted once for every toggle since.
    """
    line = col("line")
    open_from_inside = ~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))
    lines = lines.withColumns(
        {"from_outside": ends_inside_quotes(line), "from_inside": open_from_inside}
    )
    is_transition = expr("from_outside OR NOT from_inside")
    window_spec = (["file_name"], [ROW_POS])

    transitions = with_window_measures(
        lines.filter(is_transition),
        *window_spec,
        flips=cumulative("sum", "int(from_outside <> from_inside)"),
    )
    set_state_expr = f"if(from_outside = from_inside, struct({ROW_POS}, flips + int(from_outside) AS base), NULL)"
    transitions = with_window_measures(
        transitions, *window_spec, last_set=cumulative("max", set_state_expr)
    ).selectExpr(
        "file_name",
        ROW_POS,
        "line",
        "(flips + coalesce(last_set.base, 0)) % 2 = 1 AS open_after",
    )
    other_lines = lines.filter(~is_transition).selectExpr(
        "file_name", ROW_POS, "line", "boolean(NULL) AS open_after"
    )
    return with_window_measures(
        transitions.union(other_lines),
        *window_spec,
        last_turn=cumulative(
            "max", f"if(open_after IS NULL, NULL, struct({ROW_POS}, open_after))"
        ),
        next_close=reverse_cumulative("min", f"if(NOT open_after, {ROW_POS}, NULL)"),
    ).selectExpr(
        "file_name",
        ROW_POS,
        "line",
        f"if(last_turn.open_after, next_close, {ROW_POS}) AS record_end",
    )
