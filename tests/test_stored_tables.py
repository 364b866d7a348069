"""Tests that jobs which persist tables are idempotent and resume after a failure."""

from pathlib import Path

import pytest

from tests.comparison import assert_matches_crosscheck
from tests.sample_data import (
    to_dataframes,
    awkward_tables,
    split_table,
    build_source_tables,
)
from vouchline.operators.key_filter import KeyFilter
from vouchline.plans.catalog import ANALYSES
from vouchline.plans.incremental.leads import current_leads_upsert
from vouchline.plans.incremental.profile import profile_incremental_merge
from vouchline.plans.incremental.referrals import (
    referrals_upsert,
    report_incremental_refresh,
)
from vouchline.plans.quality.deliveries import referral_csv_ingest
from vouchline.plans.quality.loading import typed_tables_load
from vouchline.plans.report import batches
from vouchline.schema import LEADS, REFERRAL_LINES, REFERRAL_UPDATES, REFERRALS, USERS
from vouchline.sources.exports import Exports, load_tables
from vouchline.sources.tables import BatchTable

pytestmark = pytest.mark.usefixtures("as_if_tables_were_large")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (referrals_upsert, "referrals"),
        (report_incremental_refresh, "report"),
        (profile_incremental_merge, "profiles"),
    ],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, awkward, tmp_path, stop_before, job, last_table
):
    with stop_before(last_table, batch=1):
        job(spark, awkward, str(tmp_path))
    files_after_failure = list_data_files(tmp_path)

    assert_matches_crosscheck(job(spark, awkward, str(tmp_path)), job.__name__, awkward)
    files_after_resume = list_data_files(tmp_path)
    assert files_after_failure < files_after_resume

    assert_matches_crosscheck(job(spark, awkward, str(tmp_path)), job.__name__, awkward)
    assert list_data_files(tmp_path) == files_after_resume


def test_referrals_without_an_id_are_quarantined(spark, awkward, tmp_path):
    referrals_upsert(spark, awkward, str(tmp_path))
    exports = Exports(spark, awkward, REFERRALS, REFERRAL_UPDATES)
    id_dfs = [exports.text(name, "referral_id") for name in exports.tables]
    null_id_count = sum(df.filter("referral_id IS NULL").count() for df in id_dfs)
    assert (
        BatchTable(spark, str(tmp_path / "quarantine")).read().count()
        == null_id_count
        > 0
    )


def test_prefiltering_lookups_for_small_batch_preserves_verdicts(
    spark, awkward, monkeypatch
):
    filters = []
    monkeypatch.setattr(batches, "MIN_SPARED_ROWS", 0)
    monkeypatch.setattr(
        batches,
        "KeyFilter",
        lambda *args: filters.append(KeyFilter(*args)) or filters[-1],
    )
    assert_matches_crosscheck(
        report_incremental_refresh(spark, awkward),
        "report_incremental_refresh",
        awkward,
    )
    assert len(filters) >= 2


@pytest.mark.parametrize("pieces", [1, 4])
def test_leads_upsert_is_independent_of_batch_boundaries_and_replays(
    spark, awkward, tmp_path, pieces
):
    chunks = split_table(awkward_tables()[LEADS], pieces)
    batch_dfs = {
        batch_id: spark.createDataFrame(chunk)
        for batch_id, chunk in enumerate([*chunks, chunks[0]])
    }
    assert_matches_crosscheck(
        current_leads_upsert(spark, batch_dfs, str(tmp_path)),
        "current_leads_upsert",
        awkward,
    )


def test_csv_ingest_loads_each_file_once(spark, awkward, tmp_path):
    lines_df = load_tables(spark, awkward, [REFERRAL_LINES])[REFERRAL_LINES]
    referral_csv_ingest(
        spark,
        {REFERRAL_LINES: lines_df.filter("file_name = 'usual.csv'")},
        str(tmp_path),
    )
    assert_matches_crosscheck(
        referral_csv_ingest(spark, awkward, str(tmp_path)),
        "referral_csv_ingest",
        awkward,
    )

    quarantine_df = BatchTable(spark, str(tmp_path / "quarantine")).read()
    assert {row.outcome for row in quarantine_df.collect()} == {
        "bad_quotes",
        "too_long",
    }
    assert quarantine_df.select(lines_df.columns).exceptAll(lines_df).isEmpty()


def test_typed_load_overwrites_previous_load(spark, small, awkward, tmp_path):
    typed_tables_load(spark, small, str(tmp_path))
    typed_tables_load(spark, awkward, str(tmp_path))
    stored_tables = load_tables(spark, tmp_path)
    assert all(
        df.count() == len(awkward_tables()[name]) for name, df in stored_tables.items()
    )
    expected_dtypes = {
        ("id", "bigint"),
        ("membership_expired_date", "date"),
        ("is_deleted", "boolean"),
    }
    assert expected_dtypes < set(stored_tables[USERS].dtypes)


def test_downstream_jobs_read_typed_tables(spark, awkward, tmp_path):
    typed_tables_load(spark, awkward, str(tmp_path))
    for name in ("referral_report", "pending_referral_ageing", "late_arrival_audit"):
        assert_matches_crosscheck(ANALYSES[name](spark, tmp_path), name, awkward)
    assert (
        ANALYSES["unreadable_cells"](spark, tmp_path)
        .filter("expected_type <> 'zone'")
        .isEmpty()
    )


@pytest.mark.parametrize("name", ["typed_tables_load", "deleted_member_erasure"])
def test_refuses_to_overwrite_source_exports(spark, awkward, name):
    with pytest.raises(ValueError, match="holds the exports themselves"):
        ANALYSES[name](spark, awkward, f"file://{awkward}/")


def test_typed_load_writes_nothing_when_column_is_missing(spark, tmp_path):
    tables = build_source_tables()
    tables[REFERRALS] = tables[REFERRALS].drop_columns("referee_name")
    with pytest.raises(ValueError, match="referee_name"):
        typed_tables_load(spark, to_dataframes(spark, tables), str(tmp_path))
    assert not any(tmp_path.iterdir())
