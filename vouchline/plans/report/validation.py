"""Validate enriched referrals against the business rules and build the numbered report."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from vouchline.functions.labels import title_case
from vouchline.functions.times import (
    coalesce_timezone,
    format_timestamp,
    to_local_time_unchecked,
    known_zone,
)
from vouchline.operators.distribution import SLICE_ID, repartition_by_slice
from vouchline.operators.frames import add_codegen_barrier
from vouchline.operators.key_filter import split_by_keys
from vouchline.operators.numbering import add_surrogate_key
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.plans.report import rules
from vouchline.plans.report.enrichment import (
    HISTORY_DEDUPLICATORS,
    JOINED_ORDER_COLUMNS,
    Skew,
    enrich_referrals,
    enrich_by_slice,
    build_join_skeleton,
    restrict_to_referrals,
    deduplicate_histories,
    load_typed_inputs,
)
from vouchline.schema import EXPORT_SCHEMAS, LEADS, REFERRALS
from vouchline.session import run_concurrently
from vouchline.sources.exports import Exports, Layouts, Source
from vouchline.workspace import materialize

REPORT_ID = "referral_details_id"
FIRST_REPORT_ID = 101
VERDICT_COLUMN = "is_business_logic_valid"

# Report columns that follow the id, in output order.
REPORT_COLUMNS = (
    "referral_id",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
    "updated_at",
    "reward_granted_at",
    VERDICT_COLUMN,
)
# Formatted in title case; names and clubs keep their source casing.
REPORT_LABEL_COLUMNS = (
    "referral_source",
    "referral_source_category",
    "referral_status",
    "transaction_status",
    "transaction_type",
)
# Maps each timestamp column to the column holding the time zone it is reported in.
REPORT_TIME_ZONE_COLUMNS = {
    "referral_at": "referral_zone",
    "updated_at": "referral_zone",
    "reward_granted_at": "referral_zone",
    "transaction_at": "transaction_zone",
}
# Copied unchanged from the referral, so duplicate report rows already match on these before any join.
_PASSTHROUGH_COLUMNS = (
    "referral_id",
    "referrer_id",
    "referee_id",
    "referee_name",
    "referee_phone",
    "transaction_id",
)

_DEDUP_KEY = "_likeness"
_SORT_KEY = "_place"
_DUPLICATE_COUNT = "_copies"
_WEIGHT = "_weight"


def _option_field(help_text: str) -> bool:
    return field(default=False, metadata={"help": help_text})


@dataclass(frozen=True)
class ReportOptions:
    """Optional rule and parsing variants. Each can change the report, so all are off by default."""

    zone_fallback: bool = _option_field(
        "without a zone of the referrer, borrow that of the payment or the lead"
    )
    payment_after_referral: bool = _option_field(
        "a rewarded referral's payment must follow it"
    )
    fraud_patterns: bool = _option_field(
        "a row that shows any of the five fraud patterns is invalid"
    )
    drop_duplicates: bool = _option_field(
        "rows that print alike collapse into the first"
    )
    layouts: Layouts | None = None


DEFAULT_OPTIONS = ReportOptions()
STRICT_OPTIONS = ReportOptions(
    zone_fallback=True,
    payment_after_referral=True,
    fraud_patterns=True,
    drop_duplicates=True,
)


def with_local_times(enriched_df: DataFrame, zone_fallback: bool = False) -> DataFrame:
    """Add ``zone_name`` and a ``local_`` column for each timestamp, which is null if the time zone is unknown."""
    zone_columns = [
        "timezone_referrer",
        *(["timezone_transaction", "timezone_lead"] if zone_fallback else []),
    ]
    resolved_zones = {
        "zone_name": coalesce_timezone(*zone_columns),
        "transaction_zone": coalesce_timezone("timezone_transaction", *zone_columns),
    }
    valid_zones = {
        "referral_zone": known_zone("zone_name"),
        "transaction_zone": known_zone("transaction_zone"),
    }
    local_times = {
        f"local_{name}": to_local_time_unchecked(name, zone)
        for name, zone in REPORT_TIME_ZONE_COLUMNS.items()
    }
    return (
        enriched_df.withColumns(resolved_zones)
        .withColumns(valid_zones)
        .withColumns(local_times)
    )


def apply_validation_rules(
    enriched_df: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the source category, local times, per-rule results and the verdict to enriched referrals."""
    rule_columns = {name: rule() for name, rule in rules.REWARD_RULES.items()}
    rule_columns["valid_unrewarded"] = rules.is_valid_unrewarded()
    if "lead_source_category" in enriched_df.columns:
        rule_columns["referral_source_category"] = rules.source_category(
            "referral_source", "lead_source_category"
        )
    return (
        with_local_times(enriched_df, options.zone_fallback)
        .withColumns(rule_columns)
        .withColumn("valid_rewarded", rules.is_valid_rewarded())
        .withColumn(
            VERDICT_COLUMN,
            rules.business_logic_valid(
                options.payment_after_referral, options.fraud_patterns
            ),
        )
    )


def select_report_columns(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` followed by the report columns, formatted for output."""
    formatted_columns = {
        name: title_case(name).alias(name) for name in REPORT_LABEL_COLUMNS
    }
    formatted_columns |= {
        name: format_timestamp(f"local_{name}").alias(name)
        for name in REPORT_TIME_ZONE_COLUMNS
    }
    return validated_df.select(
        *extra_columns, *(formatted_columns.get(name, name) for name in REPORT_COLUMNS)
    )


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``_SORT_KEY``, a struct that sorts in report order and, unlike its position fields, is never a null key."""
    return rows.withColumn(
        _SORT_KEY,
        struct(
            *JOINED_ORDER_COLUMNS, xxhash64(*_PASSTHROUGH_COLUMNS).alias(_DEDUP_KEY)
        ),
    )


def _noop_observer(stage: str, subject: str, rows: DataFrame) -> DataFrame:
    return rows


class ValidationPipeline:
    """Load, join and validate a full set of exports."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        options: ReportOptions = DEFAULT_OPTIONS,
        *,
        with_leads: bool = True,
        watch: Callable[[str, str, DataFrame], DataFrame] = _noop_observer,
    ):
        """``with_leads=False`` skips a join when neither the source category nor the time zone fallback is needed.

        ``watch(stage, subject, rows)`` is a hook that may wrap each loaded or deduplicated table, and the joined rows.
        """
        self.options = options
        table_names = [name for name in EXPORT_SCHEMAS if with_leads or name != LEADS]
        self._inputs = load_typed_inputs(
            Exports(spark, source, *table_names, layouts=options.layouts)
        )

        tables = deduplicate_histories(
            {name: watch("loaded", name, df) for name, df in self._inputs.items()}
        )
        watch_tasks = {
            name: partial(watch, "current", name, tables[name])
            for name in HISTORY_DEDUPLICATORS
            if name in tables
        }
        self._skew, *current_dfs = run_concurrently(
            spark, [partial(Skew.of, self._inputs), *watch_tasks.values()]
        )
        self._tables = tables | dict(zip(watch_tasks, current_dfs))
        self._watch = watch

    @cached_property
    def enriched(self) -> DataFrame:
        """The joined rows, for queries that select few columns."""
        return self._watch("joined", "rows", enrich_referrals(self._tables, self._skew))

    @cached_property
    def gathered(self) -> DataFrame:
        """The joined rows partitioned into slices by report order, for queries that select many columns."""
        return self._watch(
            "joined", "rows", enrich_by_slice(self._tables, self._skew, self._inputs)
        )

    def rows(self, wide: bool = False) -> DataFrame:
        """Return one typed row per report row, unordered, with the columns added by ``apply_validation_rules``.

        ``wide`` reads from ``gathered``, which has more stages but shuffles fewer bytes.
        """
        return apply_validation_rules(
            add_codegen_barrier(
                self.gathered.drop(SLICE_ID) if wide else self.enriched
            ),
            self.options,
        )

    def numbered(self, *columns: Column | str, wide: bool = False) -> DataFrame:
        """Return the report id and ``columns`` for each validated row."""
        return self._numbered_rows(wide).select(REPORT_ID, *columns)

    def report(self, count_as: str | None = None) -> DataFrame:
        """Return the report in id order. When deduplicating, ``count_as`` names an extra duplicate count column."""
        if not self.options.drop_duplicates:
            return select_report_columns(self._numbered_rows(wide=True), REPORT_ID)
        candidates_df = self._possible_duplicates()
        if candidates_df.selectExpr(f"count(DISTINCT {_SORT_KEY}) = count(*)").first()[
            0
        ]:
            formatted_df = select_report_columns(
                self._numbered_firsts(candidates_df), REPORT_ID, _DUPLICATE_COUNT
            )
            return formatted_df.select(
                REPORT_ID,
                *REPORT_COLUMNS,
                *([col(_DUPLICATE_COUNT).alias(count_as)] if count_as else []),
            )
        # Non-unique positions cannot identify the row to keep, so deduplicate the whole report on all columns.
        formatted_df = select_report_columns(
            self.rows(wide=True), *JOINED_ORDER_COLUMNS
        )
        deduplicated_df = materialize(
            drop_duplicate_rows(
                formatted_df, position=JOINED_ORDER_COLUMNS, count_as=count_as
            )
        )
        return self._with_ids(deduplicated_df).drop(*JOINED_ORDER_COLUMNS)

    @cached_property
    def _outline(self) -> DataFrame:
        referrals_df = self._inputs[REFERRALS].withColumn(
            _DEDUP_KEY, xxhash64(*_PASSTHROUGH_COLUMNS)
        )
        return build_join_skeleton(self._inputs | {REFERRALS: referrals_df}, self._skew)

    def _possible_duplicates(self) -> DataFrame:
        """Return a superset of the duplicate report rows, formatted and with sort keys. Hashes are only a prefilter."""
        duplicate_keys_df = (
            self._outline.groupBy(_DEDUP_KEY).count().filter("count > 1")
        )
        referrals_df = self._inputs[REFERRALS].withColumn(
            _DEDUP_KEY, xxhash64(*_PASSTHROUGH_COLUMNS)
        )
        matched_df, _ = split_by_keys(referrals_df, duplicate_keys_df, [_DEDUP_KEY])
        tables = deduplicate_histories(
            restrict_to_referrals(
                materialize(matched_df.drop(_DEDUP_KEY)), self._inputs
            )
        )
        validated_df = apply_validation_rules(
            add_codegen_barrier(enrich_by_slice(tables, self._skew)), self.options
        )
        return _placed(
            materialize(select_report_columns(validated_df, *JOINED_ORDER_COLUMNS))
        )

    def _numbered_firsts(self, candidates_df: DataFrame) -> DataFrame:
        """Like ``_numbered_rows``, but keep only the first of each duplicate group and add ``_DUPLICATE_COUNT``.

        Only ``candidates_df`` is compared on all columns. Its counts are shuffled to the rows' existing slices.
        """
        deduplicated_df = drop_duplicate_rows(
            candidates_df.drop(_SORT_KEY),
            position=JOINED_ORDER_COLUMNS,
            count_as=_DUPLICATE_COUNT,
        )
        counts_df = candidates_df.select(_SORT_KEY).join(
            _placed(deduplicated_df).select(_SORT_KEY, _DUPLICATE_COUNT),
            _SORT_KEY,
            "left",
        )
        counts_df = materialize(
            counts_df.fillna({_DUPLICATE_COUNT: 0}).filter(f"{_DUPLICATE_COUNT} <> 1")
        ).select("*", f"{_SORT_KEY}.*")

        partitioned_counts_df = repartition_by_slice(
            counts_df, self._skew.joined
        ).select(SLICE_ID, _SORT_KEY, _DUPLICATE_COUNT)
        with_counts_df = (
            _placed(self.gathered)
            .join(partitioned_counts_df, [SLICE_ID, _SORT_KEY], "left")
            .fillna({_DUPLICATE_COUNT: 1})
        )
        retained_df = with_counts_df.filter(f"{_DUPLICATE_COUNT} > 0").withColumn(
            _WEIGHT, lit(1)
        )
        # A weight of -1 cancels each dropped row's count in the join skeleton, so ids stay consecutive.
        dropped_df = counts_df.filter(f"{_DUPLICATE_COUNT} = 0").selectExpr(
            *JOINED_ORDER_COLUMNS, f"-1 AS {_WEIGHT}"
        )
        skeleton_df = self._outline.selectExpr(
            *JOINED_ORDER_COLUMNS, f"1 AS {_WEIGHT}"
        ).unionByName(dropped_df)
        return apply_validation_rules(
            self._with_ids(
                retained_df,
                (_SORT_KEY,),
                weight=_WEIGHT,
                outline=skeleton_df,
                in_slices=True,
            ),
            self.options,
        )

    def _numbered_rows(self, wide: bool = False) -> DataFrame:
        joined_df = self.gathered if wide else self.enriched
        return apply_validation_rules(
            self._with_ids(joined_df, outline=self._outline, in_slices=wide),
            self.options,
        )

    def _with_ids(
        self,
        rows: DataFrame,
        order_by: tuple[str, ...] = JOINED_ORDER_COLUMNS,
        **kwargs,
    ) -> DataFrame:
        return add_surrogate_key(
            rows,
            order_by,
            REPORT_ID,
            start=FIRST_REPORT_ID,
            distribution=self._skew.joined,
            **kwargs,
        )


def verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``ValidationPipeline.rows`` with default options, for analyses that need neither ids nor categories."""
    return ValidationPipeline(spark, source, with_leads=False).rows()
