"""Build the report and write it as CSV or as Parquet partitioned by month."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.functions.times import UNKNOWN_PERIOD
from vouchline.plans.report.counts import RunLog
from vouchline.plans.report.validation import (
    DEFAULT_OPTIONS,
    REPORT_ID,
    STRICT_OPTIONS,
    VERDICT_COLUMN,
    ReportOptions,
    ValidationPipeline,
)
from vouchline.sources.csv_files import (
    is_sequential,
    may_read_from,
    read_csv,
    write_csv,
)
from vouchline.sources.exports import Source
from vouchline.sources.filesystem import check_safe_to_overwrite
from vouchline.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

MONTH_COLUMN = "referral_month"


@dataclass(frozen=True)
class ReportRun:
    """Result of a report job: the report read back from storage, and row counts by stage and subject."""

    report: DataFrame
    counts: dict[tuple[str, str], int]


def referral_report(
    spark: SparkSession, source: Source, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the numbered 22-column report that marks each referral as valid or as possible fraud."""
    return ValidationPipeline(spark, source, options).report()


def deduplicated_report(spark: SparkSession, source: Source) -> DataFrame:
    """Remove duplicate report rows caused by resent records or duplicate lookup keys, counting them in ``copies``."""
    return ValidationPipeline(
        spark, source, ReportOptions(drop_duplicates=True)
    ).report(count_as="copies")


def write_report_csv(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the report as CSV, sorted by id. The input may be in any order.

    A newly numbered report is already sorted, and sorting would compute it twice and add a full shuffle. So the rows
    are written as is and the output is verified. If ids are out of order or have gaps, it is sorted and rewritten.
    """
    # If the report reads from ``path``, the sort must shuffle its rows before the source files are overwritten.
    if not may_read_from(report, path):
        write_csv(report, path)
        if is_sequential(read_csv(report.sparkSession, path, report.schema), REPORT_ID):
            return
    write_csv(report.orderBy(REPORT_ID), path)


def run_report(
    spark: SparkSession,
    source: Source,
    path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    validation: type[ValidationPipeline] = ValidationPipeline,
) -> ReportRun:
    """Run the validation job end to end: read the exports, overwrite the CSV report at ``path`` and log row counts.

    A missing or malformed export fails the job before anything is written.
    """
    with RunLog() as run_log:
        report = validation(spark, source, options, watch=run_log.watch).report()
        # Row numbering already orders the rows by id, so the check in ``write_report_csv`` is unnecessary.
        write_csv(run_log.watch_verdicts(report), path)
        counts = run_log.counts()
    for (stage, subject), row_count in counts.items():
        log.info("%s %s: %d", stage, subject, row_count)
    return ReportRun(read_csv(spark, path, report.schema), counts)


def strict_referral_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the report with all options enabled: time zone fallback, payment order, fraud patterns, deduplication."""
    return run_report(
        spark, source, target or scratch_folder(spark, "strict-report"), STRICT_OPTIONS
    ).report


def publish_by_month(report: DataFrame, path: str, month: str | None = None) -> None:
    """Write the report as Parquet, partitioned by local referral month.

    If ``month`` is given, only that partition is overwritten.
    """
    if month is not None and not re.fullmatch(
        rf"[0-9]{{4}}-[0-9]{{2}}|{UNKNOWN_PERIOD}", month
    ):
        raise ValueError(f"A month is yyyy-MM or {UNKNOWN_PERIOD}, not {month!r}")
    check_safe_to_overwrite(report.sparkSession, path)
    output_df = report.withColumn(
        MONTH_COLUMN, expr(f"coalesce(left(referral_at, 7), '{UNKNOWN_PERIOD}')")
    )
    if month is None:
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=MONTH_COLUMN
        )
    else:
        # Write directly to the partition directory so that it is cleared even if the month no longer has any rows.
        output_df.filter(col(MONTH_COLUMN) == month).drop(MONTH_COLUMN).write.parquet(
            f"{path}/{MONTH_COLUMN}={month}", mode="overwrite"
        )


def report_monthly_partitions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the report by month, overwrite only the latest month's partition, and return totals per partition."""
    target = target or scratch_folder(spark, "monthly-report")
    report = materialize(referral_report(spark, source))
    publish_by_month(report, target)
    latest_month = report.selectExpr("left(max(referral_at), 7)").first()[0]
    if latest_month is not None:
        publish_by_month(report, target, latest_month)

    published_df = spark.read.schema(
        f"{report.schema.toDDL()}, {MONTH_COLUMN} string"
    ).parquet(target)
    return published_df.groupBy(MONTH_COLUMN).agg(
        expr("count(*) AS report_rows"),
        expr(f"count_if({VERDICT_COLUMN}) AS valid_rows"),
        expr("coalesce(sum(num_reward_days), 0) AS reward_days"),
        expr(f"min({REPORT_ID}) AS first_id"),
        expr(f"max({REPORT_ID}) AS last_id"),
    )
