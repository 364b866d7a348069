"""Nightly pipeline entry point: profile the exports, then build the validated report."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions.columns import quote_name, quote_text
from vouchline.operators.frames import union_all
from vouchline.plans.profiling.dataset import run_profile
from vouchline.plans.report.publishing import run_report
from vouchline.plans.report.validation import DEFAULT_OPTIONS, ReportOptions
from vouchline.sources.csv_files import read_csv
from vouchline.sources.exports import Source

PROFILE_OUTPUT = "data_profiling"
REPORT_OUTPUT = "referral_report"


def get_output_path(folder: str, output_name: str) -> str:
    return f"{folder.rstrip('/')}/{output_name}.csv"


def profile_then_report(
    spark: SparkSession,
    source: Source,
    target: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the profile and then the report to the ``target`` folder, and return a manifest of the outputs.

    The report is built only if profiling succeeds, and errors from either step propagate. Each output
    overwrites that of any previous or interrupted run, so the job is safe to rerun.
    """
    run_profile(spark, source, get_output_path(target, PROFILE_OUTPUT))
    run_report(spark, source, get_output_path(target, REPORT_OUTPUT), options)
    return build_manifest(spark, target)


def build_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Read both outputs back and return the header, row count and empty field count of each."""
    entries = []
    for run_order, output_name in enumerate((PROFILE_OUTPUT, REPORT_OUTPUT), start=1):
        output_df = read_csv(spark, get_output_path(target, output_name))
        null_count_expr = " + ".join(
            f"count_if({quote_name(name)} IS NULL)" for name in output_df.columns
        )
        entries.append(
            output_df.selectExpr(
                f"'{output_name}' AS output_name",
                f"{run_order} AS run_order",
                f"{quote_text(','.join(output_df.columns))} AS header",
                "count(*) AS row_count",
                f"{null_count_expr} AS empty_cells",
            )
        )
    return union_all(entries)
