"""Value-level column profiling: most frequent values, character patterns and distribution drift."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    regexp_replace,
    trunc,
    when,
)

from vouchline.functions.columns import ColumnOrName, as_column
from vouchline.functions.parsing import parse_utc_timestamp
from vouchline.functions.times import month_of
from vouchline.operators.cells import COLUMN, UnpivotedCells
from vouchline.operators.profiles import unpivot_raw_tables, build_statistic_columns
from vouchline.operators.reduction import top_n_per_group
from vouchline.plans.report.publishing import referral_report
from vouchline.plans.report.validation import REPORT_ID, VERDICT_COLUMN
from vouchline.schema import EXPORT_SCHEMAS, REFERRALS, ROW_POS
from vouchline.sources.exports import Exports, Source, load_tables


def profile_top_values(
    spark: SparkSession,
    source: Source,
    tables: Iterable[str] = EXPORT_SCHEMAS,
    places: int = 10,
) -> DataFrame:
    """List each column's most frequent values to detect placeholders, label variants and hot keys."""
    cells = unpivot_raw_tables(load_tables(spark, source, tables))
    counts = cells.value_counts().filter("value IS NOT NULL")
    top_values = top_n_per_group(
        counts, [COLUMN], [desc("rows"), "value"], places, "value_rank"
    )
    # Safe to broadcast: the non-null counts have one row per column.
    with_totals = top_values.join(broadcast(cells.filled_counts()), COLUMN)
    return cells.named(
        with_totals.selectExpr(
            COLUMN, "value_rank", "value", "rows AS row_count", "rows / filled AS share"
        )
    )


def value_pattern(value: ColumnOrName) -> Column:
    """Return ``HEX`` for a masked key; otherwise replace each run of digits with ``9`` and of letters with ``A``."""
    value = as_column(value)
    pattern = regexp_replace(regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "A")
    return when(value.rlike(r"\A[0-9a-f]{32}\z"), "HEX").otherwise(pattern)


def profile_value_shapes(
    spark: SparkSession, source: Source, tables: Iterable[str] = EXPORT_SCHEMAS
) -> DataFrame:
    """Group each column's values by character pattern to detect mixed formats, padding and unmasked names."""
    cells = unpivot_raw_tables(load_tables(spark, source, tables))
    by_pattern = cells.rows.filter("value IS NOT NULL").groupBy(
        COLUMN, value_pattern("value").alias("shape")
    )
    return cells.named(
        by_pattern.agg(
            expr("count(*) AS row_count"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            expr(f"min_by(value, {ROW_POS}) AS example"),
        )
    )


def profile_monthly_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Profile referrals by UTC month, including each column's distribution drift from the previous month.

    ``drift`` is the total variation distance between the two months: 0 for identical distributions and 1 for
    disjoint ones. It is computed as one minus the overlap of the distributions, so values that occur in only
    one of the months need no matching row in the other.
    """
    referrals = Exports(spark, source, REFERRALS).text(REFERRALS)
    with_month = referrals.withColumn(
        "month", trunc(parse_utc_timestamp("referral_at"), "month")
    )
    cells = UnpivotedCells({REFERRALS: with_month}, keep=(ROW_POS, "month"))

    def with_previous_month(df: DataFrame, partition_by: str, column: str) -> DataFrame:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY month)"
        is_consecutive = f"lag(month) {window} = add_months(month, -1)"
        return df.selectExpr(
            "*",
            f"if({is_consecutive}, lag({column}) {window}, NULL) AS {column}_before",
        )

    # Both stay small: each window partition has one row per month, and the broadcast table one per month and column.
    monthly_totals = cells.rows.groupBy("month", COLUMN).agg(expr("count(*) AS size"))
    counts = with_previous_month(
        cells.value_counts("month"), f"value, {COLUMN}", "rows"
    ).join(
        broadcast(with_previous_month(monthly_totals, COLUMN, "size")),
        ["month", COLUMN],
    )
    overlap_sql = (
        "least(double(rows) * size_before, double(coalesce(rows_before, 0)) * size)"
    )
    monthly_stats = counts.groupBy("month", COLUMN, "size", "size_before").agg(
        *build_statistic_columns("null_count", "distinct_count"),
        expr(f"sum({overlap_sql}) AS common"),
    )
    return monthly_stats.select(
        month_of("month").alias("month"),
        cells.column_name().alias("column_name"),
        expr("size AS total_rows"),
        expr("null_count / size AS null_share"),
        "distinct_count",
        expr("abs(1 - common / (double(size) * size_before)) AS drift"),
    )


def report_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile valid and invalid report rows separately to show which fields are missing when validation fails."""
    report = referral_report(spark, source).withColumn(ROW_POS, col(REPORT_ID))
    cells = UnpivotedCells({"report": report}, keep=(ROW_POS, VERDICT_COLUMN))
    stat_names = (
        "total_rows",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
        "sample_value",
    )
    profile = (
        cells.value_counts(VERDICT_COLUMN)
        .groupBy(VERDICT_COLUMN, COLUMN)
        .agg(*build_statistic_columns(*stat_names))
    )
    return profile.select(
        VERDICT_COLUMN, cells.column_name().alias("column_name"), *stat_names
    )
