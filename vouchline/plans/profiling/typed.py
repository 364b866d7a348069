"""Type-aware profiling: type inference, and ranges that compare numbers and times by value instead of as strings."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnan,
    isnotnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from vouchline.functions.columns import as_column
from vouchline.functions.parsing import PARSERS, missing_to_null
from vouchline.functions.times import epoch_micros, format_timestamp, from_epoch_micros
from vouchline.operators.cells import COLUMN, UnpivotedCells, literal_at_index
from vouchline.operators.frames import union_all
from vouchline.operators.profiles import unpivot_raw_tables, build_statistic_columns
from vouchline.operators.quantiles import exact_medians
from vouchline.schema import EXPORT_SCHEMAS, ColumnKind
from vouchline.sources.exports import Exports, Source, load_tables
from vouchline.workspace import materialize_and_count

WAREHOUSE_TABLES = ("customer", "orders", "lineitem", "events")

# Candidate types to infer for a string column, narrowest first.
_CANDIDATE_TYPES = {
    ColumnKind.FLAG: "boolean",
    ColumnKind.NUMBER: "bigint",
    ColumnKind.DATE: "date",
    ColumnKind.INSTANT: "timestamp",
}

# Output type of the min and max values for each column kind.
_BOUND_TYPES = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def profile_data_types(
    spark: SparkSession, source: Source, tables: Iterable[str] = EXPORT_SCHEMAS
) -> DataFrame:
    """Infer each raw column's type: ``data_type`` matches all non-null values, ``likely_type`` more than half."""
    cells = unpivot_raw_tables(load_tables(spark, source, tables))
    # Dates and timestamps have a dash after the year. Checking for it first skips their pattern matching for most cells.
    parser_inputs = dict.fromkeys(_CANDIDATE_TYPES, "value") | {
        ColumnKind.DATE: "dated",
        ColumnKind.INSTANT: "dated",
    }
    counts = (
        cells.padded(
            cells.rows.selectExpr(
                "*", "if(substring(value, 5, 1) = '-', value, NULL) AS dated"
            )
        )
        .groupBy(COLUMN)
        .agg(
            count("value").alias("value_count"),
            *(
                count(PARSERS[kind](column)).alias(f"{kind}_count")
                for kind, column in parser_inputs.items()
            ),
        )
    )

    def build_type_sql(condition: str) -> str:
        cases = " ".join(
            f"WHEN {kind}_count {condition} THEN '{name}'"
            for kind, name in _CANDIDATE_TYPES.items()
        )
        return f"CASE WHEN value_count = 0 THEN 'string' {cases} ELSE 'string' END"

    type_exprs = (
        f"{build_type_sql('= value_count')} AS data_type",
        f"{build_type_sql('* 2 > value_count')} AS likely_type",
    )
    return cells.named(counts.selectExpr("*", *type_exprs))


def profile_typed_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, exact median and maximum of the parsed values in each number, date and timestamp column."""
    exports = Exports(spark, source)
    range_schemas = {
        table: {
            name: kind
            for name, kind in schema.items()
            if kind in (ColumnKind.NUMBER, ColumnKind.DATE, ColumnKind.INSTANT)
        }
        for table, schema in EXPORT_SCHEMAS.items()
    }
    parsed_tables = {
        table: exports.text(table, *schema).select(
            *(_parse_to_ordinal(name, kind) for name, kind in schema.items())
        )
        for table, schema in range_schemas.items()
    }
    cells = UnpivotedCells(
        parsed_tables, keep=(), as_type="struct<filled: boolean, ordinal: bigint>"
    )
    ordinals, row_count = materialize_and_count(
        cells.rows.filter("value.filled").selectExpr(COLUMN, "value.*")
    )

    ranges = (
        cells.padded(ordinals)
        .groupBy(COLUMN)
        .agg(
            expr("count(ordinal) AS readable_count"),
            expr("count(filled) - count(ordinal) AS unreadable_count"),
            expr("min(ordinal) AS min"),
            expr("max(ordinal) AS max"),
        )
        .join(exact_medians(ordinals, COLUMN, "ordinal", row_count), COLUMN, "left")
        .withColumn(
            "kind",
            literal_at_index(
                [range_schemas[table][name] for table, name in cells.columns], COLUMN
            ),
        )
    )
    formatted_stats = (
        _format_ordinal(stat).alias(f"{stat}_value")
        for stat in ("min", "median", "max")
    )
    return cells.named(
        ranges.select(
            COLUMN, "kind", "readable_count", "unreadable_count", *formatted_stats
        )
    )


def _parse_to_ordinal(name: str, kind: ColumnKind) -> Column:
    """Return a struct of a non-null flag and an integer sort key: the number itself, or epoch microseconds."""
    value = PARSERS[kind](name)
    ordinal = (
        value
        if kind is ColumnKind.NUMBER
        else epoch_micros(value.cast("timestamp_ntz"))
    )
    return struct(isnotnull(name).alias("filled"), ordinal.alias("ordinal")).alias(name)


def _format_ordinal(ordinal_col: str) -> Column:
    kind = col("kind")
    timestamp = from_epoch_micros(ordinal_col)
    return (
        when(kind == ColumnKind.NUMBER.value, col(ordinal_col).cast("string"))
        .when(kind == ColumnKind.DATE.value, timestamp.cast("date").cast("string"))
        .when(kind == ColumnKind.INSTANT.value, format_timestamp(timestamp))
    )


def profile_typed_tables(
    spark: SparkSession, source: Source, tables: Iterable[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Profile typed tables of any schema, preserving numeric and chronological ordering."""
    # Columns with the same comparison type share a query plan. Each column is still read only once.
    columns_by_type: dict[tuple[str, str], dict[str, list[Column]]] = defaultdict(
        lambda: defaultdict(list)
    )
    dfs = load_tables(spark, source, tables)
    for name, df in dfs.items():
        for field in df.schema:
            kind, comparison_type, value = _to_comparable(field)
            columns_by_type[kind, comparison_type][name].append(value.alias(field.name))
    return union_all(
        _profile_columns_of_kind(
            {name: dfs[name].select(values) for name, values in columns.items()},
            kind,
            comparison_type,
        )
        for (kind, comparison_type), columns in columns_by_type.items()
    )


def _to_comparable(field: StructField) -> tuple[str, str, Column]:
    """Return a field's kind, a lossless comparison type, and its column with missing values converted to null."""
    column = as_column(field.name)
    match field.dataType:
        case IntegralType():
            return "number", "bigint", column
        case DecimalType():
            return "number", field.dataType.simpleString(), column
        case FloatType() | DoubleType():
            return "number", "double", when(~isnan(column), column)
        case TimestampType():
            return "time", "timestamp_ntz", from_epoch_micros(unix_micros(column))
        case DateType() | TimestampNTZType():
            return "time", "timestamp_ntz", column
        case StringType():
            return "text", "string", missing_to_null(field.name)
        case _:
            return "text", "string", column


def _profile_columns_of_kind(
    tables: dict[str, DataFrame], kind: str, comparison_type: str
) -> DataFrame:
    cells = UnpivotedCells(tables, keep=(), as_type=comparison_type)
    count_stats = ("total_rows", "null_count", "distinct_count")
    counts = cells.rows.groupBy(COLUMN, "value").agg(expr("count(*) AS rows"))
    profile = (
        cells.padded(counts)
        .groupBy(COLUMN)
        .agg(*build_statistic_columns(*count_stats, "min_value", "max_value"))
    )
    bound_exprs = (
        f"cast({f'{bound}_value' if bound_kind == kind else 'NULL'} AS {bound_type}) AS {bound}_{bound_kind}"
        for bound_kind, bound_type in _BOUND_TYPES.items()
        for bound in ("min", "max")
    )
    return cells.named(
        profile.selectExpr(COLUMN, f"'{kind}' AS kind", *count_stats, *bound_exprs)
    )
