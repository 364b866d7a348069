"""Subsets of the column profile, for computing individual statistics or profiling individual tables."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.profiles import (
    compute_column_statistics,
    summarize_profile,
    profile_table,
    union_profiles,
)
from vouchline.plans.profiling.dataset import dataset_profile
from vouchline.plans.report.enrichment import HISTORY_DEDUPLICATORS
from vouchline.schema import REFERRALS
from vouchline.sources.exports import (
    Source,
    load_available_tables,
    load_table,
    load_tables,
)


def column_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and null count of every column."""
    return compute_column_statistics(
        load_available_tables(spark, source), "total_rows", "null_count"
    )


def column_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null and populated percentages of every column."""
    return compute_column_statistics(
        load_available_tables(spark, source), "null_percentage", "populated_pct"
    )


def column_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct count of every column."""
    return compute_column_statistics(
        load_available_tables(spark, source), "distinct_count"
    )


def column_text_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum and maximum value of every column, compared as strings."""
    return compute_column_statistics(
        load_available_tables(spark, source), "min_value", "max_value"
    )


def column_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first value of every column as a sample."""
    return compute_column_statistics(
        load_available_tables(spark, source), "sample_value"
    )


def table_profile(
    spark: SparkSession, source: Source, table: str = REFERRALS
) -> DataFrame:
    """Profile one table."""
    return profile_table(load_table(spark, source, table), table)


def history_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the three history tables and union the results."""
    tables = load_tables(spark, source, HISTORY_DEDUPLICATORS)
    return union_profiles(profile_table(df, name) for name, df in tables.items())


def dataset_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's row count and main column statistics."""
    return summarize_profile(dataset_profile(spark, source))
