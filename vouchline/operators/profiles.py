"""Exact column profiling for any set of tables. Values are compared as strings, so ``10`` sorts before ``9``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from vouchline.operators.cells import COLUMN, UnpivotedCells
from vouchline.operators.cleaning import normalize_nulls
from vouchline.operators.frames import union_all
from vouchline.schema import ROW_POS

# The data type reported for every column; ``profile_data_types`` infers the actual types.
RAW_DATA_TYPE = "string (raw CSV)"

_TOTAL_ROWS_SQL = "coalesce(sum(rows), 0)"
_NULL_COUNT_SQL = "coalesce(sum(rows) FILTER (WHERE value IS NULL), 0)"


def _percentage_sql(count_sql: str) -> str:
    """Return SQL for ``count_sql`` as a percentage of all rows, or 0 for an empty table.

    Rounds half to even, using decimal arithmetic so that ties are exact.
    """
    return f"coalesce(double(bround(try_divide(cast(100 * ({count_sql}) AS decimal(20, 0)), {_TOTAL_ROWS_SQL}), 2)), 0)"


# SQL for each statistic, as an aggregate over one column's value counts.
STATISTICS = {
    "total_rows": _TOTAL_ROWS_SQL,
    "null_count": _NULL_COUNT_SQL,
    "null_percentage": _percentage_sql(_NULL_COUNT_SQL),
    "populated_pct": _percentage_sql(f"{_TOTAL_ROWS_SQL} - {_NULL_COUNT_SQL}"),
    "distinct_count": "count(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "sample_value": "min_by(value, first_pos) FILTER (WHERE value IS NOT NULL)",
}

SUMMARY_COLUMNS = (
    "column_name",
    "null_count",
    "distinct_count",
    "populated_pct",
    "min_value",
    "max_value",
)


def build_statistic_columns(*stat_names: str) -> list[Column]:
    return [expr(f"{STATISTICS[name]} AS {name}") for name in stat_names]


def unpivot_raw_tables(tables: Mapping[str, DataFrame]) -> UnpivotedCells:
    """Unpivot ``tables`` in name order, normalizing missing values to null.

    Tables without ``row_pos`` are assigned positions in read order.
    """

    def ensure_row_pos(table: DataFrame) -> DataFrame:
        return (
            table
            if ROW_POS in table.columns
            else table.withColumn(ROW_POS, monotonically_increasing_id())
        )

    return UnpivotedCells(
        {name: normalize_nulls(ensure_row_pos(tables[name])) for name in sorted(tables)}
    )


def compute_column_statistics(
    tables: Mapping[str, DataFrame], *stat_names: str
) -> DataFrame:
    """Compute the named ``STATISTICS`` for every column of ``tables``, ordered by table name and column position."""
    cells = unpivot_raw_tables(tables)
    # Only the distinct count requires a shuffle by value.
    counts = (
        cells.value_counts() if "distinct_count" in stat_names else cells.as_counts()
    )
    column_stats = (
        cells.padded(counts).groupBy(COLUMN).agg(*build_statistic_columns(*stat_names))
    )
    return cells.named(column_stats.orderBy(COLUMN).limit(len(cells.columns)))


def profile_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of ``tables`` with all ``STATISTICS``."""
    profile = compute_column_statistics(tables, *STATISTICS)
    return profile.selectExpr(
        "table_name", "column_name", f"'{RAW_DATA_TYPE}' AS data_type", *STATISTICS
    )


def profile_table(table: DataFrame, name: str) -> DataFrame:
    return profile_dataset({name: table})


def union_profiles(profiles: Iterable[DataFrame]) -> DataFrame:
    """Concatenate separately computed profiles."""
    return union_all(profiles)


def summarize_profile(profile: DataFrame, table_name: str | None = None) -> DataFrame:
    """Select the summary columns of a profile, optionally filtered to one table."""
    filtered_df = (
        profile
        if table_name is None
        else profile.filter(col("table_name") == table_name)
    )
    return filtered_df.select("table_name", "total_rows", *SUMMARY_COLUMNS)
