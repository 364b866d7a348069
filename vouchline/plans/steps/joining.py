"""Debug views for history deduplication, the referral joins and report id assignment."""

from pyspark.sql import Column, DataFrame, SparkSession

from vouchline.functions.parsing import extract_int, nullable_int
from vouchline.functions.times import coalesce_timezone
from vouchline.operators.cleaning import select_and_rename
from vouchline.operators.distribution import measure_distribution
from vouchline.operators.numbering import add_surrogate_key
from vouchline.plans.current import latest_lead, latest_referral_log, latest_user
from vouchline.plans.report.enrichment import (
    REFERRER_RENAMES,
    Skew,
    enrich_referrals,
    deduplicate_histories,
    load_typed_inputs,
)
from vouchline.plans.report.rules import source_category
from vouchline.plans.report.validation import (
    FIRST_REPORT_ID,
    REPORT_ID,
    ValidationPipeline,
    with_local_times,
    select_report_columns,
)
from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    USERS,
)
from vouchline.sources.csv_files import materialize_positions
from vouchline.sources.exports import Exports, Source


def join_referrals_with(
    spark: SparkSession, source: Source, table_names: list[str], *columns: Column | str
) -> DataFrame:
    """Join the referrals to ``table_names`` only, and select ``row_pos`` and ``columns``."""
    inputs = load_typed_inputs(Exports(spark, source, REFERRALS, *table_names))
    return enrich_referrals(deduplicate_histories(inputs), Skew.of(inputs)).select(
        ROW_POS, *columns
    )


def latest_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each member."""
    return latest_user(Exports(spark, source, USERS).typed(USERS))


def latest_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each lead."""
    return latest_lead(Exports(spark, source, LEADS).typed(LEADS))


def latest_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reward decision for each referral."""
    return latest_referral_log(Exports(spark, source, REWARD_LOGS).typed(REWARD_LOGS))


def members_as_referrers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest member records, renamed to the report's referrer columns."""
    return select_and_rename(latest_users(spark, source), REFERRER_RENAMES)


def referrals_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its status on the status id."""
    return join_referrals_with(
        spark, source, [STATUSES], "user_referral_status_id", "referral_status"
    )


def referrals_with_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its rewards on the reward id."""
    return join_referrals_with(
        spark,
        source,
        [REWARDS],
        "referral_reward_id",
        "reward_value",
        "num_reward_days",
    )


def referrals_with_decision(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its latest reward decision."""
    return join_referrals_with(
        spark,
        source,
        [REWARD_LOGS],
        "referral_id",
        "is_reward_granted",
        "reward_granted_at",
    )


def referrals_with_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its payments on the transaction id."""
    return join_referrals_with(
        spark, source, [TRANSACTIONS], *EXPORT_SCHEMAS[TRANSACTIONS]
    )


def referrals_with_referrer(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its referrer's latest member record."""
    return join_referrals_with(spark, source, [USERS], *REFERRER_RENAMES.values())


def referrals_with_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its referee's latest lead record."""
    return join_referrals_with(
        spark, source, [LEADS], "referee_id", "lead_source_category", "timezone_lead"
    )


def source_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source category (sales channel) derived for each referral."""
    input_columns = ("referral_source", "lead_source_category")
    return join_referrals_with(
        spark,
        source,
        [LEADS],
        *input_columns,
        source_category(*input_columns).alias("referral_source_category")
    )


def reward_day_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of days parsed from each referral's reward text."""
    return join_referrals_with(
        spark,
        source,
        [REWARDS],
        "reward_value",
        extract_int("reward_value").alias("num_reward_days"),
    )


def printed_reward_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's reward days as formatted in the report: an integer string or null."""
    return join_referrals_with(
        spark,
        source,
        [REWARDS],
        nullable_int("num_reward_days").cast("string").alias("printed_days"),
    )


def payment_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting time zone of each referral's payment, falling back to the referrer's if it has none."""
    zone_columns = ("timezone_transaction", "timezone_referrer")
    return join_referrals_with(
        spark,
        source,
        [TRANSACTIONS, USERS],
        *zone_columns,
        coalesce_timezone(*zone_columns).alias("zone_name")
    )


def borrowed_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's three candidate time zones, the one the fallback selects, and the local referral time."""
    zone_columns = ("timezone_referrer", "timezone_transaction", "timezone_lead")
    local_times_df = with_local_times(
        ValidationPipeline(spark, source).enriched, zone_fallback=True
    )
    return local_times_df.select(
        ROW_POS, *zone_columns, "zone_name", "local_referral_at"
    )


def numbered_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report id each referral would get without any join fan-out."""
    referrals_df = materialize_positions(
        Exports(spark, source, REFERRALS).text(REFERRALS, "referral_id")
    )
    distribution = measure_distribution(referrals_df, order_by=[ROW_POS])
    return add_surrogate_key(
        referrals_df,
        [ROW_POS],
        REPORT_ID,
        start=FIRST_REPORT_ID,
        distribution=distribution,
    )


def unnumbered_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report rows with the referral's ``row_pos`` instead of the report id, which avoids a sort."""
    return select_report_columns(
        ValidationPipeline(spark, source).rows(wide=True), ROW_POS
    )
