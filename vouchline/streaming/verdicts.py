"""Streaming jobs that validate incoming referrals and update their verdicts as reward decisions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.operators.distribution import find_hot_keys
from vouchline.operators.frames import create_literal_df
from vouchline.operators.joins import lookup_join
from vouchline.plans.current import latest_referral_log
from vouchline.plans.report.batches import BatchValidator
from vouchline.plans.report.rules import all_rules_pass_except
from vouchline.plans.report.validation import (
    REPORT_ID,
    VERDICT_COLUMN,
    ValidationPipeline,
    select_report_columns,
)
from vouchline.schema import EXPORT_SCHEMAS, LEADS, REFERRALS, REWARD_LOGS, ROW_POS
from vouchline.sources.exports import Source, load_tables
from vouchline.sources.tables import BatchTable, UpsertTable
from vouchline.streaming.inbox import Inbox, create_foreach_batch_writer, get_raw_schema

# Batch id of the initial verdicts, written before any reward log is applied. Micro-batch ids are offset to follow it.
_INITIAL_LOG_POS = 0


def stream_referral_verdicts(
    spark: SparkSession, inbox: Inbox, source: Source, target: str
) -> DataFrame:
    """Validate incoming referrals against the other six exports in ``source``, and route invalid ones to review.

    Rows are appended to ``report`` and ``review`` under ``target``, with ``row_pos`` in place of the report id.
    Returns the report table.
    """
    validator = BatchValidator(spark, source)
    report_table = BatchTable(spark, f"{target}/report")
    review_table = BatchTable(spark, f"{target}/review")

    def validate_batch(referrals_df: DataFrame, batch_id: int) -> None:
        report_table.append(
            batch_id, select_report_columns(validator(referrals_df), ROW_POS)
        )
        review_table.append(
            batch_id,
            report_table.read_batches([batch_id]).filter(f"NOT {VERDICT_COLUMN}"),
        )

    inbox.run(
        spark,
        target,
        report=create_foreach_batch_writer(
            inbox.typed(spark, REFERRALS), validate_batch
        ),
    )
    return report_table.read()


def stream_verdict_revisions(
    spark: SparkSession, inbox: Inbox, source: Source, target: str
) -> DataFrame:
    """Update stored verdicts as reward decisions arrive: a grant can make a referral valid, and a revocation reverts that.

    The other rules are evaluated once, so each micro-batch only compares its decisions with the stored ones and
    upserts the rows that have a newer decision. Returns the ``verdicts`` table under ``target``.
    """
    verdicts_table = UpsertTable(spark, f"{target}/verdicts", [REPORT_ID])
    if not verdicts_table.batches:
        verdicts_table.append(
            _INITIAL_LOG_POS, _compute_initial_verdicts(spark, source)
        )
    hot_keys = find_hot_keys(
        verdicts_table.read_batches([_INITIAL_LOG_POS]), "referral_id"
    )

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = latest_referral_log(batch_df).selectExpr(
            "user_referral_id AS referral_id",
            f"struct({ROW_POS}, created_at, is_reward_granted) AS decision",
        )
        existing_df = verdicts_table.read(
            verdicts_table.narrowing(decisions_df, "referral_id")
        )
        updates_df = (
            lookup_join(
                existing_df, decisions_df, "referral_id", hot=hot_keys, row_id=REPORT_ID
            )
            .filter("decision IS NOT NULL")
            .filter(
                f"struct(decision.created_at, ~decision.{ROW_POS}) > struct(log_created_at, ~log_pos)"
            )
            .withColumns(
                {
                    "log_pos": col(f"decision.{ROW_POS}"),
                    "log_created_at": col("decision.created_at"),
                    "is_reward_granted": col("decision.is_reward_granted"),
                    VERDICT_COLUMN: expr(
                        "valid_unrewarded OR (valid_if_granted AND decision.is_reward_granted IS TRUE)"
                    ),
                }
            )
        )
        verdicts_table.append(
            _INITIAL_LOG_POS + 1 + batch_id, updates_df.drop("decision")
        )

    reward_logs_df = inbox.typed(spark, REWARD_LOGS).select(
        ROW_POS, "user_referral_id", "created_at", "is_reward_granted"
    )
    inbox.run(
        spark,
        target,
        verdicts=create_foreach_batch_writer(reward_logs_df, upsert_verdicts),
    )
    return verdicts_table.read().drop("valid_unrewarded", "valid_if_granted")


def _compute_initial_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    tables = load_tables(
        spark,
        source,
        (name for name in EXPORT_SCHEMAS if name not in (REWARD_LOGS, LEADS)),
    )
    tables[REWARD_LOGS] = create_literal_df(
        spark, [], get_raw_schema(REWARD_LOGS)
    ).limit(0)
    return ValidationPipeline(spark, tables, with_leads=False).numbered(
        "referral_id",
        expr("bigint(NULL) AS log_pos"),
        expr("reward_granted_at AS log_created_at"),
        "is_reward_granted",
        VERDICT_COLUMN,
        "valid_unrewarded",
        all_rules_pass_except("reward_granted").alias("valid_if_granted"),
    )
