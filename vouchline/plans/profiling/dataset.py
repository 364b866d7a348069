"""The profiling job: null, distinct, minimum, maximum and sample statistics for every column."""

import logging
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.profiles import (
    SUMMARY_COLUMNS,
    profile_dataset,
    summarize_profile,
)
from vouchline.schema import EXPORT_SCHEMAS
from vouchline.sources.csv_files import read_csv, write_csv
from vouchline.sources.exports import Source, load_available_tables

log = logging.getLogger(__name__)


def dataset_profile(
    spark: SparkSession, source: Source, tables: Iterable[str] = EXPORT_SCHEMAS
) -> DataFrame:
    """Profile the raw string values of every column in the exports, regardless of schema.

    Missing tables are logged and skipped.
    """
    return profile_dataset(load_available_tables(spark, source, tables))


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the profile. It has only one row per column, so it is written as a single file."""
    write_csv(profile.coalesce(1), path)


def format_summary(profile: DataFrame) -> str:
    """Format a profile as text: each table's name and row count, followed by one line per column."""
    lines = []
    for (table_name, row_count), column_profiles in groupby(
        summarize_profile(profile).collect(), key=lambda row: row[:2]
    ):
        lines.append(f"{table_name}: {row_count} rows")
        for column_profile in column_profiles:
            details = ", ".join(
                f"{name}={column_profile[name]!r}" for name in SUMMARY_COLUMNS[1:]
            )
            lines.append(f"  {column_profile.column_name}: {details}")
    return "\n".join(lines)


def run_profile(
    spark: SparkSession,
    source: Source,
    path: str,
    tables: Iterable[str] = EXPORT_SCHEMAS,
) -> DataFrame:
    """Run the profiling job: overwrite the CSV at ``path``, log a summary and return the saved profile."""
    profile = dataset_profile(spark, source, tables)
    write_profile_csv(profile, path)
    saved_profile = read_csv(spark, path, profile.schema)
    log.info("Wrote the profile to %s\n%s", path, format_summary(saved_profile))
    return saved_profile
