"""Load the raw exports into typed tables and quarantine values that fail to parse."""

from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from vouchline.functions.parsing import PARSERS
from vouchline.functions.times import known_zone
from vouchline.operators.cells import COLUMN, UnpivotedCells, literal_at_index
from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    ColumnKind,
)
from vouchline.session import run_concurrently
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import replace_table
from vouchline.workspace import scratch_folder

# Typed columns that no validation result or report field depends on.
_UNUSED_BY_REPORT = {
    (LEADS, "created_at"),
    (REWARDS, "created_at"),
    (STATUSES, "created_at"),
    (REWARD_LOGS, "id"),
}

_PARSERS_BY_KIND = PARSERS | {ColumnKind.ZONE: known_zone}


def _is_unparseable(name: str, kind: ColumnKind) -> Column:
    """Flag non-null values that fail to parse. Missing values must already be normalized to null."""
    return isnotnull(name) & isnull(_PARSERS_BY_KIND[kind](name))


def typed_tables_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all seven exports as cleaned, typed tables for downstream jobs, and return the stored referrals.

    No rows are dropped. Each table gains ``unreadable_count``, the number of non-null values in the row that
    failed to parse. If a table is missing an expected column, the load fails before anything is written.
    ``target`` can then be used as the source of any job that reads the seven exports.
    """
    target = target or scratch_folder(spark, "typed-tables")
    exports = Exports(spark, source)
    exports.check_apart(target)
    typed_tables = {
        name: _cast_and_count_failures(exports.text(name), schema)
        for name, schema in EXPORT_SCHEMAS.items()
    }
    write_tasks = (
        partial(replace_table, df, f"{target}/{name}.parquet")
        for name, df in typed_tables.items()
    )
    return dict(zip(typed_tables, run_concurrently(spark, write_tasks)))[REFERRALS]


def _cast_and_count_failures(df: DataFrame, schema: dict[str, ColumnKind]) -> DataFrame:
    parsed_columns = {
        name: PARSERS[kind](name) for name, kind in schema.items() if kind in PARSERS
    }
    non_null_count = reduce(
        add, (expr(f"int({name} IS NOT NULL)") for name in parsed_columns)
    )
    # Parse failures are the non-null count before parsing minus the non-null count after.
    typed_df = df.withColumns({**parsed_columns, "unreadable_count": non_null_count})
    return typed_df.withColumn(
        "unreadable_count", col("unreadable_count") - non_null_count
    )


def unreadable_cells(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine every value that the report would silently convert to null, so the data owner can fix it."""
    exports = Exports(spark, source)
    invalid_by_table = {}
    for table, schema in EXPORT_SCHEMAS.items():
        checked_columns = [
            name
            for name in schema
            if schema[name] in _PARSERS_BY_KIND
            and (table, name) not in _UNUSED_BY_REPORT
        ]
        invalid_values = (
            when(_is_unparseable(name, schema[name]), col(name)).alias(name)
            for name in checked_columns
        )
        invalid_by_table[table] = exports.text(table, *checked_columns).select(
            ROW_POS, *invalid_values
        )

    cells = UnpivotedCells(invalid_by_table)
    quarantine = cells.rows.filter("value IS NOT NULL").select(
        cells.table_name().alias("table_name"),
        ROW_POS,
        cells.column_name().alias("column_name"),
        literal_at_index(
            [EXPORT_SCHEMAS[table][name] for table, name in cells.columns], COLUMN
        ).alias("expected_type"),
        expr("value AS raw_value"),
    )
    return replace_table(quarantine, target, "unreadable-cells")
