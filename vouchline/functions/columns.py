"""Helpers for quoting column names and comparing columns with literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

type ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_names(names: Iterable[str]) -> str:
    """Quote column names and join them into a comma-separated SQL list."""
    return ", ".join(map(quote_name, names))


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def as_column(column: ColumnOrName) -> Column:
    return col(quote_name(column)) if isinstance(column, str) else column


def is_one_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Test membership like ``Column.isin``, avoiding one JVM call per value when given a column name."""
    values = list(values)
    if isinstance(column, str) and values:
        return expr(f"{quote_name(column)} IN ({', '.join(map(quote_text, values))})")
    return as_column(column).isin(values)


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that the result is safe to negate."""
    return as_column(condition).eqNullSafe(True)


def concat_matching_names(conditions: dict[str, str]) -> Column:
    """Return the names whose SQL condition is true, in order, as a comma-separated string."""
    cases = ", ".join(
        f"if({condition}, {quote_text(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {cases})")
