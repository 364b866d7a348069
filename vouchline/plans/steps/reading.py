"""Debug views for ingestion: null normalization, type parsing, label formatting and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from vouchline.functions.labels import strip_or_empty, title_case
from vouchline.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_numeric,
    parse_utc_timestamp,
)
from vouchline.functions.times import format_timestamp, to_local_time
from vouchline.operators.cells import UnpivotedCells
from vouchline.operators.frames import union_all
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    REFERRALS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    ColumnKind,
)
from vouchline.sources.exports import (
    Exports,
    Source,
    load_available_tables,
    load_tables,
)

_LABEL_COLUMNS = {
    REFERRALS: ["referral_source"],
    STATUSES: ["description"],
    TRANSACTIONS: ["transaction_status", "transaction_type"],
    LEADS: ["source_category"],
}


def _get_columns_of_kind(kind: ColumnKind) -> dict[str, list[str]]:
    columns_by_table = {
        table: [name for name in schema if schema[name] is kind]
        for table, schema in EXPORT_SCHEMAS.items()
    }
    return {table: names for table, names in columns_by_table.items() if names}


def _parse_cells(
    spark: SparkSession,
    source: Source,
    columns_by_table: Mapping[str, Sequence[str]],
    parser: Callable[[str], Column],
) -> DataFrame:
    """Unpivot the given columns to one row per cell, with its location, raw ``value`` and parsed ``read_as``."""
    exports = Exports(spark, source, *columns_by_table)
    cells = UnpivotedCells(
        {
            table: exports.text(table, *names)
            for table, names in columns_by_table.items()
        }
    )
    return cells.named(cells.rows.withColumn("read_as", parser("value")))


def _sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    def count_rows_and_columns(name: str) -> DataFrame:
        column_count = len(tables[name].drop(ROW_POS).columns)
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"{column_count} AS column_count",
            "count(*) AS row_count",
        )

    return union_all(map(count_rows_and_columns, tables))


def export_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the columns and rows of all seven exports, failing if any is missing."""
    return _sizes(load_tables(spark, source))


def available_export_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the columns and rows of the available exports, skipping missing ones."""
    return _sizes(load_available_tables(spark, source))


def cleaned_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the referrals with all missing-value markers normalized to null."""
    return Exports(spark, source, REFERRALS).text(REFERRALS)


def distinct_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the referrals, keeping each first occurrence with its count in ``copies``."""
    return drop_duplicate_rows(cleaned_referrals(spark, source), count_as="copies")


def flag_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed value of each cell in the boolean columns."""
    return _parse_cells(
        spark, source, _get_columns_of_kind(ColumnKind.FLAG), parse_boolean
    )


def number_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed value of each cell in the numeric id columns."""
    return _parse_cells(
        spark, source, _get_columns_of_kind(ColumnKind.NUMBER), parse_numeric
    )


def date_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed value of each membership expiry date."""
    return _parse_cells(
        spark, source, _get_columns_of_kind(ColumnKind.DATE), parse_date
    )


def instant_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed UTC value of each cell in the timestamp columns."""
    return _parse_cells(
        spark, source, _get_columns_of_kind(ColumnKind.INSTANT), parse_utc_timestamp
    )


def printed_instants(spark: SparkSession, source: Source) -> DataFrame:
    """Return each timestamp in the report's format, still in UTC."""
    return _parse_cells(
        spark,
        source,
        _get_columns_of_kind(ColumnKind.INSTANT),
        lambda column: format_timestamp(parse_utc_timestamp(column)),
    )


def title_cased_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each label in title case, as it appears in the report."""
    return _parse_cells(spark, source, _LABEL_COLUMNS, title_case)


def stripped_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each label trimmed of leading and trailing whitespace, which the rules ignore."""
    return _parse_cells(spark, source, _LABEL_COLUMNS, strip_or_empty)


def local_payment_times(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each payment's timestamp to its club's time zone."""
    payments_df = Exports(spark, source, TRANSACTIONS).typed(
        TRANSACTIONS, "transaction_at", "timezone_transaction"
    )
    return payments_df.withColumn(
        "local_at", to_local_time("transaction_at", "timezone_transaction")
    )
