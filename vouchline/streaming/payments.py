"""Streaming payment jobs: deduplication, referral matching and column profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from vouchline.functions.labels import tidy
from vouchline.functions.parsing import missing_to_null, parse_utc_timestamp
from vouchline.functions.times import (
    MICROS_PER_DAY,
    UNKNOWN_PERIOD,
    micros_between,
    period_start,
)
from vouchline.operators.cells import COLUMN, UnpivotedCells
from vouchline.operators.cleaning import normalize_nulls
from vouchline.operators.distribution import measure_distribution
from vouchline.operators.joins import lookup_join
from vouchline.operators.profiles import build_statistic_columns
from vouchline.plans.report.rules import is_paid
from vouchline.schema import REFERRALS, ROW_POS, TRANSACTIONS
from vouchline.sources.tables import BatchTable, HistoryTable, UpsertTable
from vouchline.streaming.inbox import (
    Inbox,
    create_append_writer,
    create_foreach_batch_writer,
    create_upsert_writer,
)
from vouchline.workspace import materialize_counted


def stream_dedup_transactions(
    spark: SparkSession, inbox: Inbox, target: str
) -> DataFrame:
    """Clean and deduplicate incoming payments, with no watermark limiting how late a duplicate can arrive.

    Distinct rows are appended to the ``transactions`` table under ``target``, which is returned. Rows with a
    missing id or a missing or unparseable timestamp are written to ``quarantine`` in their raw form.
    """
    deduplicated_df = (
        inbox.typed(spark, TRANSACTIONS)
        .withColumns(
            {
                column: tidy(column)
                for column in ("transaction_status", "transaction_type")
            }
        )
        .filter("transaction_id IS NOT NULL AND transaction_at IS NOT NULL")
        .drop(ROW_POS)
        .dropDuplicates()
    )
    is_invalid = isnull(missing_to_null("transaction_id")) | isnull(
        parse_utc_timestamp("transaction_at")
    )
    inbox.run(
        spark,
        target,
        transactions=create_append_writer(deduplicated_df, f"{target}/transactions"),
        quarantine=create_append_writer(
            inbox.raw(spark, TRANSACTIONS).filter(is_invalid), f"{target}/quarantine"
        ),
    )
    return spark.read.schema(deduplicated_df.schema).parquet(f"{target}/transactions")


def stream_referral_payment_match(
    spark: SparkSession, inbox: Inbox, target: str, max_days: int = 31
) -> DataFrame:
    """Join each referral to the paid transactions it references that occur within ``max_days`` after it.

    Either side can arrive arbitrarily late, so the full history must be retained. It is stored in a Parquet table
    rather than in stream-stream join state, where a hot key would be permanently pinned to one task. Each
    micro-batch appends its new matches to the ``pairs`` table under ``target``, which is returned.
    """
    history_table = HistoryTable(spark, f"{target}/arrivals", "transaction_id")
    pairs_table = BatchTable(spark, f"{target}/pairs")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_id, batch_df.withColumn("arrived_in", lit(batch_id)))
        pairs_table.append(
            batch_id,
            _find_new_payment_matches(
                history_table.rows_for(batch_id), batch_id, max_days * MICROS_PER_DAY
            ),
        )

    referrals_df = inbox.typed(spark, REFERRALS).selectExpr(
        "false AS is_payment",
        ROW_POS,
        "transaction_id",
        "referral_at AS at",
        "referral_id",
        "referrer_id",
    )
    paid_transactions_df = inbox.typed(spark, TRANSACTIONS).filter(is_paid())
    payments_df = paid_transactions_df.selectExpr(
        "true AS is_payment", ROW_POS, "transaction_id", "transaction_at AS at"
    )
    events_df = referrals_df.unionByName(payments_df, allowMissingColumns=True).dropna(
        subset=["transaction_id", "at"]
    )
    inbox.run(spark, target, pairs=create_foreach_batch_writer(events_df, match_batch))
    return pairs_table.read()


def _find_new_payment_matches(
    history_df: DataFrame, batch_id: int, max_lag_micros: int
) -> DataFrame:
    """Return the referral-payment matches within ``max_lag_micros`` whose later-arriving row is in ``batch_id``.

    Event time is bucketed into periods of the maximum lag. A referral joins only to payments in its own period and the
    next, and a referral from an earlier batch only to new payments, so distant or already stored pairs are never generated.
    """
    history_df, row_count = materialize_counted(
        history_df.withColumn("period", period_start("at", max_lag_micros))
    )
    join_key_exprs = (
        "if(is_payment, NULL, transaction_id) AS claimed",
        "if(is_payment, transaction_id, NULL) AS paid",
    )
    referral_hot_keys, payment_hot_keys = measure_distribution(
        history_df.selectExpr(*join_key_exprs), ["claimed", "paid"], rows=row_count
    ).hot.values()

    referrals_df = (
        history_df.filter("NOT is_payment")
        .withColumn(
            "period", expr(f"explode(array(period, period + {max_lag_micros}))")
        )
        .withColumn(
            "is_new",
            expr(
                f"explode(if(arrived_in = {batch_id}, array(true, false), array(true)))"
            ),
        )
    )
    payments_df = history_df.filter("is_payment").selectExpr(
        "transaction_id",
        "period",
        f"arrived_in = {batch_id} AS is_new",
        f"{ROW_POS} AS transaction_pos",
        "at AS paid_at",
    )
    joined_df = lookup_join(
        referrals_df,
        payments_df,
        "transaction_id",
        also_on=("period", "is_new"),
        hot=referral_hot_keys.without_null(),
        right_hot=payment_hot_keys.without_null(),
        right_row_id="transaction_pos",
    )
    return joined_df.select(
        col(ROW_POS).alias("referral_pos"),
        "transaction_pos",
        "transaction_id",
        "referral_id",
        "referrer_id",
        micros_between("at", "paid_at").alias("lag_micros"),
    ).filter(f"lag_micros > 0 AND lag_micros <= {max_lag_micros}")


def stream_column_profile(spark: SparkSession, inbox: Inbox, target: str) -> DataFrame:
    """Profile raw payment values by UTC day and column, upserting the results into ``profile`` under ``target``."""
    event_day = coalesce(
        parse_utc_timestamp("transaction_at").cast("date").cast("string"),
        lit(UNKNOWN_PERIOD),
    )
    payments_df = normalize_nulls(inbox.raw(spark, TRANSACTIONS)).withColumn(
        "event_day", event_day
    )
    cells = UnpivotedCells({TRANSACTIONS: payments_df}, keep=(ROW_POS, "event_day"))
    statistic_names = (
        "total_rows",
        "null_count",
        "min_value",
        "max_value",
        "sample_value",
    )
    profile_df = (
        cells.as_counts()
        .groupBy("event_day", COLUMN)
        .agg(*build_statistic_columns(*statistic_names))
        .select("event_day", cells.column_name().alias("column_name"), *statistic_names)
    )
    profile_table = UpsertTable(
        spark, f"{target}/profile", ["event_day", "column_name"]
    )
    inbox.run(spark, target, profile=create_upsert_writer(profile_df, profile_table))
    return profile_table.read()
