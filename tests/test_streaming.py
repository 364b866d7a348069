"""Tests that streaming jobs match the batch results after a mid-stream restart or failure."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.comparison import assert_matches_crosscheck, assert_same_rows
from tests.sample_data import (
    awkward_tables,
    split_table,
    write_inbox_file,
    build_raw_table,
)
from vouchline import cli
from vouchline.schema import (
    EXPORT_SCHEMAS,
    REFERRALS,
    REWARD_LOGS,
    ROW_POS,
    TRANSACTIONS,
)
from vouchline.sources.exports import Exports
from vouchline.sources.tables import BatchTable
from vouchline.streaming.alerts import (
    stream_referrer_alerts,
    stream_reward_retry_storms,
)
from vouchline.streaming.inbox import Inbox
from vouchline.streaming.payments import (
    stream_column_profile,
    stream_dedup_transactions,
    stream_referral_payment_match,
)
from vouchline.streaming.verdicts import (
    stream_referral_verdicts,
    stream_verdict_revisions,
)

pytestmark = pytest.mark.usefixtures("as_if_tables_were_large")


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    """Return a landing zone with the three event exports, each split into three micro-batches."""
    for name in (REFERRALS, REWARD_LOGS, TRANSACTIONS):
        for file_index, chunk in enumerate(split_table(awkward_tables()[name], 3)):
            write_inbox_file(tmp_path / "inbox", name, file_index, chunk)
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_referral_payment_match, "pairs"), (stream_reward_retry_storms, "storms")],
)
def test_failure_between_writes_loses_no_data(
    spark, awkward, inbox, target, stop_before, job, table
):
    with stop_before(table, batch=1):
        job(spark, inbox, target)
    assert_matches_crosscheck(job(spark, inbox, target), job.__name__, awkward)


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_referrer_alerts, "alerts"), (stream_column_profile, "profile")],
)
def test_failure_after_write_does_not_double_count(
    spark, awkward, inbox, target, stop_after, job, table
):
    with stop_after(table, batch=1):
        job(spark, inbox, target)
    assert_matches_crosscheck(job(spark, inbox, target), job.__name__, awkward)


def test_revised_verdicts_converge_to_batch_report(
    spark, awkward, inbox, target, stop_after
):
    with stop_after("verdicts", batch=2):
        stream_verdict_revisions(spark, inbox, awkward, target)
    revised_df = stream_verdict_revisions(spark, inbox, awkward, target)
    assert_matches_crosscheck(revised_df, "stream_verdict_revisions", awkward)


def test_deduplicates_across_restarts(spark, awkward, tmp_path, target):
    transactions = awkward_tables()[TRANSACTIONS]
    write_inbox_file(tmp_path, TRANSACTIONS, 0, transactions.slice(0, 1000))
    cli.main(["stream", "stream_dedup_transactions", str(tmp_path), target])
    write_inbox_file(tmp_path, TRANSACTIONS, 1, transactions)
    deduplicated_df = stream_dedup_transactions(spark, Inbox(str(tmp_path)), target)
    assert_matches_crosscheck(deduplicated_df, "stream_dedup_transactions", awkward)

    typed_df = Exports(spark, awkward, TRANSACTIONS).typed(TRANSACTIONS)
    invalid_df = typed_df.filter(
        "transaction_id IS NULL OR transaction_at IS NULL"
    ).select(ROW_POS)
    quarantine_df = spark.read.parquet(f"{target}/quarantine")
    assert_same_rows(
        quarantine_df.select(ROW_POS).distinct().collect(), invalid_df.collect()
    )


def test_polling_job_processes_new_files_until_stopped(
    spark, awkward, tmp_path, target
):
    first_chunk, second_chunk = split_table(awkward_tables()[TRANSACTIONS], 2)
    write_inbox_file(tmp_path, TRANSACTIONS, 0, first_chunk)
    landing_zone = Inbox(str(tmp_path), poll_interval="200 milliseconds", partitions=2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_column_profile, spark, landing_zone, target)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_inbox_file(tmp_path, TRANSACTIONS, 1, second_chunk)
                while len(BatchTable(spark, f"{target}/profile").batches) < 2:
                    query.processAllAvailable()
            finally:
                query.stop()
        assert_matches_crosscheck(future.result(), "stream_column_profile", awkward)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_event_merges_two_retry_storms(spark, tmp_path, target):
    def build_reward_logs(*event_times: str):
        rows = [
            {"user_referral_id": "r", "created_at": f"2025-01-01T{event_time}Z"}
            for event_time in event_times
        ]
        return build_raw_table(EXPORT_SCHEMAS[REWARD_LOGS], rows)

    run_job = partial(
        stream_reward_retry_storms, spark, Inbox(str(tmp_path)), target, min_rows=2
    )
    write_inbox_file(
        tmp_path,
        REWARD_LOGS,
        0,
        build_reward_logs(
            "10:00:00", "10:05:00", "10:25:00", "10:25:00", "10:35:00.000001"
        ),
    )
    assert [row.log_rows for row in run_job().collect()] == [2, 2]
    write_inbox_file(tmp_path, REWARD_LOGS, 1, build_reward_logs("10:15:00"))
    assert [
        (row.first_at.minute, row.last_at.minute, row.log_rows)
        for row in run_job().collect()
    ] == [(0, 25, 5)]
