"""Test the validation job's individual rules, CSV input and output, and CLI. All personal data is synthetic."""

import csv
import logging
from pathlib import Path

import pytest

from tests.comparison import assert_matches_crosscheck, connect_duckdb
from tests.sample_data import (
    to_dataframes,
    awkward_tables,
    build_source_tables,
    write_csv_files,
)
from vouchline import cli
from vouchline.crosscheck import crosscheck_sql
from vouchline.plans.nightly import profile_then_report
from vouchline.plans.report.publishing import (
    publish_by_month,
    referral_report,
    run_report,
    write_report_csv,
)
from vouchline.plans.report.validation import VERDICT_COLUMN, ReportOptions
from vouchline.schema import EXPORT_SCHEMAS, LEADS, REFERRAL_COLUMNS, REFERRALS
from vouchline.session import temporary_settings
from vouchline.sources.csv_files import read_csv, scan_csv_raw, write_csv

SORT_MERGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}

# A rewarded referral that passes every rule, with the columns of all source tables flattened into one record.
VALID_REFERRAL = {
    "referral_at": "2024-05-10T03:00:00Z",
    "referral_source": "Lead",
    "source_category": "online",
    "timezone_location": "Asia/Tokyo",
    "description": "Berhasil",
    "reward_value": "10 days",
    "transaction_status": "PAID",
    "transaction_type": "NEW",
    "transaction_at": "2024-05-12T03:00:38.971Z",
    "transaction_location": "NORTH PARK",
    "timezone_transaction": "Asia/Makassar",
    "name": "ana lee",
    "timezone_homeclub": "Asia/Jakarta",
    "membership_expired_date": "2024-12-31",
    "is_deleted": "false",
    "created_at": "2024-05-13T00:00:00Z",
    "is_reward_granted": "TRUE",
}
NO_REWARD_OVERRIDES = {"description": "Menunggu", "referral_reward_id": "null"}

# Case name -> (overrides to VALID_REFERRAL, expected verdict, the option that flips the verdict, if any).
TRUTH_TABLE = {
    "sound": ({}, True, None),
    "no reward": ({"referral_reward_id": None}, False, None),
    "zero days": ({"reward_value": "0 days"}, False, None),
    "reward without days": ({"reward_value": "towel"}, False, None),
    "rewarded but pending": ({"description": "Menunggu"}, False, None),
    "untidy status": ({"description": " BERHASIL "}, True, None),
    "no transaction id": ({"transaction_id": "NULL"}, False, None),
    "refunded": ({"transaction_status": "REFUNDED"}, False, None),
    "rejoined": ({"transaction_type": "REJOIN"}, False, None),
    "paid in June locally": ({"transaction_at": "2024-05-31T16:00:00Z"}, False, None),
    "paid a year later": ({"transaction_at": "2025-05-12T03:00:00Z"}, False, None),
    "paid at the same instant": (
        {"transaction_at": VALID_REFERRAL["referral_at"]},
        True,
        "payment_after_referral",
    ),
    "membership ends that day": ({"membership_expired_date": "2024-05-10"}, True, None),
    "membership ended": ({"membership_expired_date": "2024-05-09"}, False, None),
    "no expiry date": ({"membership_expired_date": None}, False, None),
    "expiry date from a spreadsheet": (
        {"membership_expired_date": "9/2/2024"},
        False,
        None,
    ),
    "deleted": ({"is_deleted": "true"}, False, None),
    "unreadable deletion flag": ({"is_deleted": "no"}, False, None),
    "no log": ({"user_referral_id": "another"}, False, None),
    "not granted": ({"is_reward_granted": "FALSE"}, False, None),
    "payment without zone": ({"timezone_transaction": None}, True, None),
    "payment in unknown zone": ({"timezone_transaction": "Mars/Base"}, False, None),
    "referrer in unknown zone": ({"timezone_homeclub": "Mars/Base"}, False, None),
    "referrer without zone": ({"timezone_homeclub": None}, False, "zone_fallback"),
    "pending, unpaid": (NO_REWARD_OVERRIDES | {"transaction_id": None}, True, None),
    "pending but paid": (NO_REWARD_OVERRIDES, True, "fraud_patterns"),
    "failed with zero days": (
        {"description": "tidak berhasil", "reward_value": "0 days"},
        True,
        "fraud_patterns",
    ),
    "unknown status": (
        NO_REWARD_OVERRIDES | {"user_referral_status_id": "999"},
        False,
        None,
    ),
}


def build_truth_table_sources():
    string_keys = (
        "referral_id",
        "user_referral_id",
        "referrer_id",
        "user_id",
        "referee_id",
        "lead_id",
        "transaction_id",
    )
    numeric_keys = ("id", "referral_reward_id", "user_referral_status_id")
    rows = [
        dict.fromkeys(string_keys, case)
        | dict.fromkeys(numeric_keys, str(index))
        | VALID_REFERRAL
        | overrides
        for index, (case, (overrides, _, _)) in enumerate(TRUTH_TABLE.items())
    ]
    return build_source_tables(**dict.fromkeys(EXPORT_SCHEMAS, rows))


def read_part_files(folder: Path) -> list[dict[str, str]]:
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with open(part_file, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def cases_folder(tmp_path_factory) -> str:
    return write_csv_files(
        build_truth_table_sources(), tmp_path_factory.mktemp("cases")
    )


@pytest.mark.parametrize(
    "option", [None, "zone_fallback", "payment_after_referral", "fraud_patterns"]
)
def test_truth_table(spark, option):
    options = ReportOptions(**({option: True} if option else {}))
    report_df = referral_report(
        spark, to_dataframes(spark, build_truth_table_sources()), options
    )
    expected = {
        case: is_valid != (bool(option) and flip_option == option)
        for case, (_, is_valid, flip_option) in TRUTH_TABLE.items()
    }
    assert {
        row.referral_id: row.is_business_logic_valid for row in report_df.collect()
    } == expected


def test_cli_writes_report(spark, cases_folder, tmp_path):
    cli.main(
        ["report", cases_folder, str(tmp_path / "new" / "folder"), "--zone-fallback"]
    )
    part_file, *_ = sorted((tmp_path / "new/folder/referral_report.csv").glob("part-*"))
    assert part_file.read_text().splitlines()[1] == (
        "101,sound,Lead,Online,2024-05-10 10:00:00,sound,ana lee,,,sound,,,Berhasil,10,"
        "sound,Paid,2024-05-12 11:00:38,NORTH PARK,New,,2024-05-13 07:00:00,True"
    )


def test_cli_lists_and_runs_analyses_and_reports_errors(
    spark, cases_folder, tmp_path, capsys
):
    cli.main(["list"])
    assert "fraud_rings: Group referrers" in capsys.readouterr().out
    cli.main(
        ["analyse", "current_users", cases_folder, "--target", str(tmp_path / "users")]
    )
    assert spark.read.parquet(str(tmp_path / "users")).count() == len(TRUTH_TABLE)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["report", str(tmp_path), str(tmp_path / "out")])
    assert "lead_log.csv" in capsys.readouterr().err


def test_run_report_writes_sorted_csv_and_logs_row_counts(
    spark, awkward, tmp_path, caplog
):
    source = write_csv_files(awkward_tables(), tmp_path / "in")
    target = tmp_path / "out"
    with caplog.at_level(logging.INFO, "vouchline"):
        run = run_report(spark, source, str(target))

    assert_matches_crosscheck(run.report, "referral_report", awkward)
    ids = [int(record["referral_details_id"]) for record in read_part_files(target)]
    assert ids == list(range(101, 101 + len(ids)))
    with connect_duckdb(awkward) as connection:
        expected_counts = connection.sql(crosscheck_sql("stage_row_counts")).fetchall()
    assert run.counts == {
        (stage, subject): row_count for stage, subject, row_count in expected_counts
    }
    assert f"joined rows: {len(ids)}" in caplog.text
    assert (
        f"joined extra_rows: {len(ids) - len(awkward_tables()[REFERRALS])}"
        in caplog.text
    )


def write_pending_referrals(folder: Path, line_endings: list[str]) -> str:
    """Write CSV exports with one valid pending referral per line ending, except the first, which terminates the header."""
    write_csv_files(
        build_source_tables(
            user_referral_statuses=[{"id": "1", "description": "Menunggu"}]
        ),
        folder,
    )
    lines = [
        ",".join(REFERRAL_COLUMNS),
        *(f",r{index},,,,,,,,,1" for index in range(1, len(line_endings))),
    ]
    (folder / f"{REFERRALS}.csv").write_bytes(
        "".join(map(str.__add__, lines, line_endings)).encode()
    )
    return str(folder)


@pytest.mark.parametrize(("first", "second"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_mixed_line_endings_do_not_drop_referrals(spark, tmp_path, first, second):
    run = run_report(
        spark,
        write_pending_referrals(tmp_path / "in", [first] * 51 + [second] * 50),
        str(tmp_path / "out"),
    )
    assert run.counts["verdict", "valid"] == run.report.count() == 100


def test_malformed_csv_fails_job_before_writing_output(spark, tmp_path, capsys):
    source = write_pending_referrals(tmp_path / "in", ["\n", '\n"', "\n", '"\n', "\n"])
    with pytest.raises(SystemExit, match="1"):
        cli.main(["report", source, str(tmp_path / "out"), "--no-multiline"])
    assert "user_referrals.csv: a quote is left open" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_accepts_custom_date_formats(spark, cases_folder, tmp_path):
    cli.main(
        [
            "report",
            cases_folder,
            str(tmp_path),
            "--layout",
            "user_logs",
            "membership_expired_date",
            "M/d/yyyy",
        ]
    )
    verdicts = {
        row["referral_id"]: row[VERDICT_COLUMN]
        for row in read_part_files(tmp_path / "referral_report.csv")
    }
    assert verdicts["expiry date from a spreadsheet"] == verdicts["sound"] == "True"


def test_ids_are_stable_when_file_partitioning_changes_between_passes(spark, tmp_path):
    # Adding or removing executors changes the number of input partitions.
    write_csv(
        spark.range(0, 9000, 1, 6).selectExpr(
            *(f"id AS {name}" for name in REFERRAL_COLUMNS)
        ),
        str(tmp_path),
    )
    source = to_dataframes(spark, build_source_tables()) | {
        REFERRALS: scan_csv_raw(spark, str(tmp_path))
    }
    report_df = referral_report(spark, source).select(
        "referral_details_id", "referral_id"
    )
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert list(map(tuple, report_df.collect())) == [
            (101 + index, str(index)) for index in range(9000)
        ]


def test_run_log_counts_rows_skipped_by_sort_merge_join(spark, tmp_path):
    members = [{"user_id": key} for key in "abcdefgh"]
    source = to_dataframes(
        spark,
        build_source_tables(user_referrals=[{"referrer_id": "a"}], user_logs=members),
    )
    with temporary_settings(spark, SORT_MERGE_JOIN_CONF):
        assert run_report(spark, source, str(tmp_path)).counts[
            "current", "user_logs"
        ] == len(members)


def test_empty_lookup_tables_do_not_drop_referrals(spark, tmp_path):
    source = to_dataframes(
        spark, build_source_tables(user_referrals=[{"referral_id": "a"}, {}])
    )
    run = run_report(spark, source, str(tmp_path))
    assert sorted(row[:2] for row in run.report.collect()) == [(101, "a"), (102, None)]
    assert run.counts["loaded", LEADS] == 0 and run.counts["verdict", "invalid"] == 2


def test_rerun_overwrites_partial_output(spark, awkward, tmp_path):
    stale_file = tmp_path / "referral_report.csv" / "part-00000-of-a-stopped-run.csv"
    stale_file.parent.mkdir()
    stale_file.write_text("referral_details_id\n1\n")
    assert_matches_crosscheck(
        profile_then_report(spark, awkward, str(tmp_path)),
        "profile_then_report",
        awkward,
    )
    assert not stale_file.exists()


def test_nightly_pipeline_profiles_first_and_stops_if_either_step_fails(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        profile_then_report(spark, {}, str(tmp_path))
    assert not any(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError, match="paid_transactions"):
        profile_then_report(
            spark,
            to_dataframes(spark, {LEADS: build_source_tables()[LEADS]}),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["data_profiling.csv"]


def test_shuffled_report_is_written_in_id_order(spark, tmp_path):
    write_report_csv(
        spark.range(101, 400).toDF("referral_details_id").repartition(5), str(tmp_path)
    )
    assert [
        int(record["referral_details_id"]) for record in read_part_files(tmp_path)
    ] == list(range(101, 400))


def test_written_report_can_be_sorted_in_place(spark, tmp_path):
    report_df = spark.range(101, 400).toDF("referral_details_id").repartition(5)
    write_csv(report_df, str(tmp_path))
    write_report_csv(read_csv(spark, str(tmp_path), report_df.schema), str(tmp_path))
    assert [
        int(record["referral_details_id"]) for record in read_part_files(tmp_path)
    ] == list(range(101, 400))


def test_republishing_a_month_overwrites_only_its_partition(spark, tmp_path):
    timestamps_sql = "array('2025-01-31 10:00:00', '2025-02-01', NULL)"
    report_df = spark.range(6).selectExpr(
        "id", f"{timestamps_sql}[int(id % 3)] AS referral_at"
    )
    publish_by_month(report_df, str(tmp_path))
    original_files = set(tmp_path.glob("*/part-*"))
    publish_by_month(report_df.filter("id > 2"), str(tmp_path), "2025-02")

    changed_files = original_files ^ set(tmp_path.glob("*/part-*"))
    assert {path.parent.name for path in changed_files} == {"referral_month=2025-02"}
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        2,
        3,
        4,
        5,
    ]

    publish_by_month(report_df.filter("id = 0"), str(tmp_path), "unknown")
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        3,
        4,
    ]
