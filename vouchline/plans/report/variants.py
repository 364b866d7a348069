"""Report variants that interpret the inputs differently and include the default verdict for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from vouchline.operators.joins import (
    broadcast_if_small,
    join_copartitioned,
    lookup_join,
)
from vouchline.plans.history.as_of import join_member_as_of
from vouchline.plans.report.enrichment import JOINED_ORDER_COLUMNS, REFERRER_COLUMNS
from vouchline.plans.report.publishing import run_report
from vouchline.plans.report.validation import (
    REPORT_COLUMNS,
    REPORT_ID,
    VERDICT_COLUMN,
    ReportOptions,
    ValidationPipeline,
    select_report_columns,
    apply_validation_rules,
)
from vouchline.schema import (
    REFERRALS,
    REWARD_LOGS,
    ROW_POS,
    TRANSACTIONS,
    USER_SAVES,
    USERS,
)
from vouchline.sources.exports import Exports, Layouts, Source, load_tables
from vouchline.workspace import materialize, scratch_folder

_DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
# Date formats found in exports that staff have opened and re-saved in a spreadsheet.
SPREADSHEET_DATE_FORMATS: Layouts = {
    USERS: {"membership_expired_date": "M/d/yyyy"},
    REFERRALS: {"referral_at": _DAY_FIRST_FORMAT, "updated_at": _DAY_FIRST_FORMAT},
    TRANSACTIONS: {"transaction_at": _DAY_FIRST_FORMAT},
    REWARD_LOGS: {"created_at": _DAY_FIRST_FORMAT},
}


def declared_layout_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    layouts: Layouts = SPREADSHEET_DATE_FORMATS,
) -> DataFrame:
    """Write the report, also parsing the date and time formats in ``layouts`` so they do not invalidate earned rewards.

    Returns the report as read back, plus ``valid_by_default``, the verdict without the extra formats.
    """
    tables = load_tables(spark, source)
    run = run_report(
        spark,
        tables,
        target or scratch_folder(spark, "layout-report"),
        ReportOptions(layouts=layouts),
    )
    baseline_df = ValidationPipeline(spark, tables, with_leads=False).numbered(
        VERDICT_COLUMN, wide=True
    )
    # Compare only the verdicts, which avoids reshuffling the wide report unless too many differ to broadcast.
    changed_df = materialize(
        baseline_df.join(
            run.report.select(REPORT_ID, VERDICT_COLUMN),
            [REPORT_ID, VERDICT_COLUMN],
            "left_anti",
        )
    )
    changed_df = broadcast_if_small(changed_df.toDF("id", "usual"))
    comparison_df = run.report.join(changed_df, col(REPORT_ID) == col("id"), "left")
    return comparison_df.select(
        *run.report.columns, coalesce("usual", VERDICT_COLUMN).alias("valid_by_default")
    )


def point_in_time_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the report, validating each referral against the member record as of the referral time.

    ``user_log_pos`` identifies that record; without one the referrer is treated as unknown.
    ``valid_today`` is the default verdict, based on the latest member record.
    """
    target = target or scratch_folder(spark, "point-in-time-report")
    return run_report(spark, source, target, validation=_PointInTimeValidation).report


class _PointInTimeValidation(ValidationPipeline):
    """Validate against both the latest and the as-of member record, assigning report ids only once."""

    def __init__(
        self, spark: SparkSession, source: Source, options: ReportOptions, **kwargs
    ):
        super().__init__(spark, source, options, **kwargs)
        referral_times_df = (
            self._inputs[REFERRALS]
            .selectExpr(ROW_POS, "referrer_id AS user_id", "referral_at AS at")
            .dropna()
        )
        members_df = join_member_as_of(
            referral_times_df, Exports(spark, source, USERS, USER_SAVES)
        ).select(ROW_POS, "member")
        # A heavily duplicated payment fans a referral out over many slices, each of which needs its member record.
        self._wide = not self._skew.repeated_payments
        if self._wide:
            self.gathered = join_copartitioned(
                self.gathered, members_df, self._skew.joined
            )
        else:
            hot_keys = self._skew.joined.hot[ROW_POS]
            self.enriched = lookup_join(
                self.enriched,
                members_df,
                ROW_POS,
                hot=hot_keys,
                row_id=JOINED_ORDER_COLUMNS,
            )

    def report(self) -> DataFrame:
        current_df = self._numbered_rows(self._wide).withColumnRenamed(
            VERDICT_COLUMN, "valid_today"
        )
        as_of_columns = {
            new_name: col("member")[old_name]
            for old_name, new_name in REFERRER_COLUMNS.items()
            if old_name != "user_id"
        }
        extra_columns = "user_log_pos", "valid_today"
        formatted_df = select_report_columns(
            apply_validation_rules(current_df.withColumns(as_of_columns), self.options),
            REPORT_ID,
            *extra_columns
        )
        return formatted_df.select(REPORT_ID, *REPORT_COLUMNS, *extra_columns)
