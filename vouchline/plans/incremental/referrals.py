"""Incremental upserts of new and changed referrals into the stored referral and report tables.

The latest version of a referral is the one with the greatest ``updated_at``; ties keep the version received first.
"""

from functools import cache, partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from vouchline.functions.columns import concat_matching_names
from vouchline.functions.parsing import missing_to_null
from vouchline.operators.cleaning import apply_types
from vouchline.operators.reduction import latest_per_key
from vouchline.plans.current import get_current_referrals
from vouchline.plans.report.batches import BatchValidator, validate_single_batch
from vouchline.plans.report.validation import VERDICT_COLUMN, select_report_columns
from vouchline.schema import (
    EXPORT_SCHEMAS,
    REFERRAL_COLUMNS,
    REFERRAL_UPDATES,
    REFERRALS,
    ROW_POS,
)
from vouchline.session import run_concurrently
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import BatchTable, UpsertTable
from vouchline.workspace import materialize, scratch_folder

BATCH_NO = "batch_no"
INITIAL_BATCH_NO = 0


def _load_referral_updates(exports: Exports) -> DataFrame:
    updates = exports.raw(REFERRAL_UPDATES, BATCH_NO, *REFERRAL_COLUMNS)
    return updates.withColumn(BATCH_NO, col(BATCH_NO).cast("int"))


def load_referral_batches(spark: SparkSession, source: Source) -> dict[int, DataFrame]:
    """Return the raw rows of the initial load and each incremental batch, keyed by ascending batch number."""
    exports = Exports(spark, source, REFERRALS, REFERRAL_UPDATES)
    updates = _load_referral_updates(exports)
    batch_numbers = sorted(
        row[0] for row in updates.select(BATCH_NO).distinct().collect()
    )
    if batch_numbers and batch_numbers[0] <= INITIAL_BATCH_NO:
        raise ValueError(
            f"Deliveries are numbered from {INITIAL_BATCH_NO + 1}, but one has {BATCH_NO} {batch_numbers[0]}"
        )
    update_batches = {
        batch_no: updates.filter(f"{BATCH_NO} = {batch_no}").drop(BATCH_NO)
        for batch_no in batch_numbers
    }
    return {INITIAL_BATCH_NO: exports.raw(REFERRALS), **update_batches}


class ReferralStore:
    """Stores the latest version of each referral under ``folder`` and quarantines rows with a missing id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = UpsertTable(spark, f"{folder}/referrals", ["referral_id"])
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def merge(self, batch_no: int, raw_df: DataFrame) -> None:
        """Upsert one raw batch. Idempotent: a batch that has already been merged is skipped."""
        typed_df = apply_types(raw_df, EXPORT_SCHEMAS[REFERRALS]).withColumn(
            BATCH_NO, lit(batch_no)
        )
        write_tasks = [
            partial(
                self._store_versions,
                batch_no,
                typed_df.filter("referral_id IS NOT NULL"),
            ),
            partial(
                self.quarantine.append,
                batch_no,
                raw_df.filter(isnull(missing_to_null("referral_id"))),
            ),
        ]
        run_concurrently(raw_df.sparkSession, write_tasks)

    def _store_versions(self, batch_no: int, batch_df: DataFrame) -> None:
        """Append new and updated referrals, with ``action`` recording the change relative to the initial load."""
        if batch_no in self.versions.batches:
            return
        upserts = self.versions.newer(batch_df, order_by=["updated_at"])
        if batch_no == INITIAL_BATCH_NO:
            upserts = upserts.withColumn("action", lit("kept"))
        else:
            initial_df = self.versions.read_batches([INITIAL_BATCH_NO]).transform(
                self.versions.narrowing(batch_df, "referral_id")
            )
            existing_keys = initial_df.selectExpr("referral_id", "'updated' AS action")
            upserts = upserts.join(existing_keys, "referral_id", "left").fillna(
                "inserted", ["action"]
            )
        self.versions.append(batch_no, upserts)


def referrals_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the initial load and all incremental batches into a table, ignoring stale and duplicate versions."""
    store = ReferralStore(spark, target or scratch_folder(spark, "referral-store"))
    for batch_no, batch_df in load_referral_batches(spark, source).items():
        store.merge(batch_no, batch_df)
    return store.versions.read().select(*REFERRAL_COLUMNS, BATCH_NO, "action")


def report_incremental_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the stored report incrementally, validating only the referrals changed by each batch."""
    target = target or scratch_folder(spark, "report-store")
    store = ReferralStore(spark, target)
    report = UpsertTable(spark, f"{target}/report", ["referral_id"])
    batches = load_referral_batches(spark, source)
    pending_batches = [
        batch_no for batch_no in batches if batch_no not in report.batches
    ]
    get_validator = cache(partial(BatchValidator, spark, source))

    def publish_batch(batch_no: int) -> None:
        report.append(
            batch_no,
            select_report_columns(
                get_validator()(store.versions.read_batches([batch_no])), BATCH_NO
            ),
        )

    # Merge each batch concurrently with the validation of the previous one.
    merge_tasks = [
        partial(store.merge, batch_no, batches[batch_no])
        for batch_no in pending_batches
    ]
    validation_tasks = (
        [
            get_validator,
            *(partial(publish_batch, batch_no) for batch_no in pending_batches),
        ]
        if pending_batches
        else []
    )
    for tasks in zip_longest(merge_tasks, validation_tasks):
        run_concurrently(spark, filter(None, tasks))
    return report.read().selectExpr(f"* EXCEPT ({BATCH_NO})", BATCH_NO)


def verdict_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals that incremental batches insert or whose verdict they change, with the changed columns.

    Only referrals with a newer version are validated. A version is valid if all of its report rows are valid.
    """
    exports = Exports(spark, source, REFERRALS, REFERRAL_UPDATES)
    updates = apply_types(
        _load_referral_updates(exports), EXPORT_SCHEMAS[REFERRALS]
    ).filter("referral_id IS NOT NULL")
    version_expr = f"struct({ROW_POS}, {', '.join(REFERRAL_COLUMNS)})"
    old_versions = get_current_referrals(exports, *REFERRAL_COLUMNS).selectExpr(
        "referral_id", f"{version_expr} AS old"
    )
    latest_updates = latest_per_key(
        updates, ["referral_id"], ["updated_at"], tie_break=[BATCH_NO, ROW_POS]
    )
    new_versions = latest_updates.selectExpr(
        "referral_id", BATCH_NO, f"{version_expr} AS new"
    )

    changed_columns = concat_matching_names(
        {name: f"old.{name} IS DISTINCT FROM new.{name}" for name in REFERRAL_COLUMNS}
    )
    both_versions = materialize(
        new_versions.join(old_versions, "referral_id", "left")
        .filter("old IS NULL OR struct(new.updated_at) > struct(old.updated_at)")
        .withColumn("changed_columns", when(isnotnull("old"), changed_columns))
        .selectExpr(
            BATCH_NO,
            "changed_columns",
            "stack(2, false, old, true, new) AS (is_new, version)",
        )
        .filter("version IS NOT NULL")
        .selectExpr(BATCH_NO, "changed_columns", "is_new", "version.*")
    )
    change_expr = "concat(if(was_valid IS NULL, 'new_', 'became_'), if(is_valid, 'valid', 'invalid')) AS change"
    return (
        validate_single_batch(spark, source, both_versions)
        .groupBy("referral_id", BATCH_NO, "changed_columns")
        .agg(
            expr(f"bool_and({VERDICT_COLUMN}) FILTER (WHERE NOT is_new) AS was_valid"),
            expr(f"bool_and({VERDICT_COLUMN}) FILTER (WHERE is_new) AS is_valid"),
        )
        .filter("was_valid IS DISTINCT FROM is_valid")
        .selectExpr("referral_id", change_expr, BATCH_NO, "changed_columns")
    )
