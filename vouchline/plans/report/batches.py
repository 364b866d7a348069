"""Batch-level referral validation for the incremental and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.distribution import SLICE_ID
from vouchline.operators.frames import add_codegen_barrier
from vouchline.operators.key_filter import KeyFilter
from vouchline.plans.report.enrichment import (
    LARGE_LOOKUP_TABLES,
    Skew,
    Tables,
    enrich_referrals,
    find_repeated_payments,
    enrich_by_slice,
    deduplicate_histories,
    load_typed_inputs,
)
from vouchline.plans.report.validation import (
    DEFAULT_OPTIONS,
    ReportOptions,
    apply_validation_rules,
)
from vouchline.schema import FOREIGN_KEYS, REFERRALS
from vouchline.session import run_concurrently
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize_counted

# Prefiltering the lookups costs two extra Spark jobs, so it must remove at least this many rows from the shuffles.
MIN_SPARED_ROWS = 300_000


class BatchValidator:
    """Validate referral batches against the six lookup tables, which are typed and deduplicated once and reused."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        options: ReportOptions = DEFAULT_OPTIONS,
    ):
        self.options = options
        tables = deduplicate_histories(
            load_typed_inputs(Exports(spark, source, *FOREIGN_KEYS))
        )
        tasks = [
            partial(materialize_counted, tables[name]) for name in LARGE_LOOKUP_TABLES
        ]
        tasks.append(partial(find_repeated_payments, tables))
        *materialized, self._repeated_payments = run_concurrently(spark, tasks)
        self._tables = tables | {
            name: table for name, (table, _) in zip(LARGE_LOOKUP_TABLES, materialized)
        }
        self._lookup_rows = sum(row_count for _, row_count in materialized)

    def __call__(self, referrals: DataFrame) -> DataFrame:
        """Validate a batch of typed referrals. The input is read several times.

        A small batch shuffles only the lookup rows it references, so the cost scales with the batch size.
        """
        tables = self._tables | {REFERRALS: referrals}
        skew = Skew.of(tables, self._repeated_payments)
        if (
            self._lookup_rows - len(LARGE_LOOKUP_TABLES) * skew.joined.rows
            >= MIN_SPARED_ROWS
        ):
            tables = _prefilter_lookups(tables)
        return apply_validation_rules(
            add_codegen_barrier(enrich_by_slice(tables, skew).drop(SLICE_ID)),
            self.options,
        )


def validate_single_batch(
    spark: SparkSession, source: Source, referrals: DataFrame
) -> DataFrame:
    """Validate a single batch. The lookups are not reused, so only the referenced history rows are deduplicated."""
    tables = load_typed_inputs(Exports(spark, source, *FOREIGN_KEYS)) | {
        REFERRALS: referrals
    }
    filtered_tables, skew = run_concurrently(
        spark, (partial(_prefilter_lookups, tables), partial(Skew.of, tables))
    )
    return apply_validation_rules(
        add_codegen_barrier(
            enrich_referrals(deduplicate_histories(filtered_tables), skew)
        )
    )


def _prefilter_lookups(tables: Tables) -> Tables:
    """Filter the large lookup tables by the referrals' join keys. Some unreferenced rows may remain."""
    key_filter = KeyFilter(
        tables[REFERRALS], *(FOREIGN_KEYS[name].column for name in LARGE_LOOKUP_TABLES)
    )
    return tables | {
        name: key_filter(tables[name], FOREIGN_KEYS[name].key)
        for name in LARGE_LOOKUP_TABLES
    }
