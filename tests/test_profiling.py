"""Test the profiling job and check that approximate results stay within their documented error bounds."""

import logging
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_matches_crosscheck
from tests.sample_data import awkward_tables, create_df, write_csv_files
from vouchline.operators.profiles import summarize_profile, profile_table
from vouchline.plans.current import get_current_referrals
from vouchline.plans.profiling.approximate import (
    JOIN_KEYS,
    approx_dataset_profile,
    approx_hot_join_keys,
)
from vouchline.plans.profiling.dataset import dataset_profile, run_profile
from vouchline.plans.profiling.relations import foreign_key_discovery
from vouchline.plans.profiling.typed import profile_typed_tables
from vouchline.plans.programme.conversion import approx_payment_lag_quantiles
from vouchline.plans.programme.reach import approx_referee_reach
from vouchline.schema import EXPORT_SCHEMAS, REFERRALS, TRANSACTIONS
from vouchline.sources.exports import Exports


@pytest.fixture(params=["awkward", "medium", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_profile_compares_values_as_strings_and_rounds_half_to_even(spark):
    df = create_df(
        spark,
        [("N/A", None), ("9", "")] + [("10", "null")] * 30,
        "id string, blank string",
    )
    profile_df = profile_table(df, "t")
    assert [row[1:2] + row[3:] for row in profile_df.collect()] == [
        ("id", 32, 1, 3.12, 96.88, 2, "10", "9", "9"),
        ("blank", 32, 32, 100.0, 0.0, 0, None, None, None),
    ]
    assert summarize_profile(profile_df, "t").count() == 2
    assert summarize_profile(profile_df, "other").isEmpty()


def test_run_profile_writes_single_sorted_csv_and_logs_summary(
    spark, awkward, tmp_path, caplog
):
    source = write_csv_files(awkward_tables(), tmp_path / "in")
    target = tmp_path / "out"
    with caplog.at_level(logging.INFO, "vouchline"):
        profile_df = run_profile(spark, source, str(target))

    assert_matches_crosscheck(profile_df, "dataset_profile", awkward)
    assert len(list(target.glob("part-*"))) == 1
    expected_order = [
        (name, column)
        for name in sorted(EXPORT_SCHEMAS)
        for column in EXPORT_SCHEMAS[name]
    ]
    assert [row[:2] for row in profile_df.collect()] == expected_order
    assert (
        "referral_rewards: 6 rows\n  id: null_count=0, distinct_count=6, populated_pct=100.0"
        in caplog.text
    )


def test_profile_handles_irregular_headers_and_empty_csv_files(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(",a,a,it's `x`.y\n0,1,2,3\n")
    (tmp_path / "void.csv").touch()
    profile_df = dataset_profile(spark, tmp_path, ["odd", "void"])
    assert [(row.column_name, row.sample_value) for row in profile_df.collect()] == [
        ("_c0", "0"),
        ("a1", "1"),
        ("a2", "2"),
        ("it's `x`.y", "3"),
    ]


def test_typed_profile_handles_decimal_date_timestamp_and_boolean(spark):
    df = spark.range(9, 11).selectExpr(
        "1e30BD + id AS amount",
        "date_from_unix_date(id) AS day",
        "timestamp_seconds(id) AS at",
        "id = 9 AS flag",
    )
    profile = {
        row.column_name: row
        for row in profile_typed_tables(spark, {"t": df}, ["t"]).collect()
    }
    assert {row.distinct_count for row in profile.values()} == {2}
    assert profile["amount"].min_number == 1e30
    assert profile["day"].max_time == datetime(1970, 1, 11)
    assert profile["at"].min_time == datetime(1970, 1, 1, 0, 0, 9)
    assert (profile["flag"].kind, profile["flag"].max_text) == ("text", "true")


def test_foreign_key_discovery_handles_more_than_64_columns(spark):
    wide_df = spark.range(4).selectExpr(
        *(f"concat('c{index}-', id) AS c{index}" for index in range(70))
    )
    narrow_df = spark.range(3).selectExpr("concat('c69-', id % 2) AS link")
    candidates_df = foreign_key_discovery(
        spark, {"wide": wide_df, "narrow": narrow_df}, ["wide", "narrow"]
    )
    assert sorted(map(tuple, candidates_df.collect())) == [
        ("narrow", "link", "wide", "c69", 2, 2, 1.0, True),
        ("wide", "c69", "narrow", "link", 2, 4, 0.5, False),
    ]


def test_approximate_profile(spark, folder):
    exact = {row[:2]: row for row in dataset_profile(spark, folder).collect()}
    estimated = {
        row[:2]: row for row in approx_dataset_profile(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for column, row in estimated.items():
        assert is_close_count(row.approx_distinct, exact[column].distinct_count)
        assert all(
            row[name] == exact[column][name]
            for name in ("total_rows", "null_count", "min_value", "max_value")
        )


def test_hot_join_keys(spark, folder):
    estimates = {row[:3]: row for row in approx_hot_join_keys(spark, folder).collect()}
    exports = Exports(spark, folder)
    for table, keys in JOIN_KEYS.items():
        rows = exports.text(table, *keys).collect()
        for key in keys:
            for value, count in Counter(row[key] for row in rows).items():
                estimate = estimates.pop((table, key, value), None)
                if estimate is None:
                    assert count < 0.01 * len(rows)
                else:
                    assert (
                        count >= 0.005 * len(rows) >= abs(estimate.approx_rows - count)
                    )
                    assert estimate.total_rows == len(rows)
    assert not estimates


def test_referee_reach(spark, folder):
    referrals_by_day = defaultdict(list)
    for row in (
        Exports(spark, folder, REFERRALS)
        .typed(REFERRALS)
        .filter("referral_at IS NOT NULL")
        .collect()
    ):
        referrals_by_day[row.referral_at.date()].append(row)

    estimates = approx_referee_reach(spark, folder).collect()
    assert sorted(row.referral_day for row in estimates) == sorted(referrals_by_day)
    for day, row_count, referee_count, referrer_count in estimates:
        window_rows = [
            row
            for days_ago in range(30)
            for row in referrals_by_day.get(day - timedelta(days_ago), [])
        ]
        assert row_count == len(window_rows)
        assert is_close_count(
            referee_count, len({row.referee_phone for row in window_rows} - {None})
        )
        assert is_close_count(
            referrer_count, len({row.referrer_id for row in window_rows} - {None})
        )


def test_payment_lag_quantiles(spark, folder):
    exports = Exports(spark, folder, REFERRALS, TRANSACTIONS)
    payment_times = defaultdict(list)
    lags_by_source = defaultdict(list)
    for row in exports.typed(TRANSACTIONS).collect():
        if (
            row.transaction_id
            and row.transaction_at
            and (row.transaction_status or "").strip().lower() == "paid"
        ):
            payment_times[row.transaction_id].append(row.transaction_at)
    for row in get_current_referrals(
        exports, "transaction_id", "referral_at", "referral_source"
    ).collect():
        if row.referral_at and row.transaction_id in payment_times:
            source = row.referral_source and row.referral_source.strip().title()
            lags_by_source[source].append(
                (
                    min(payment_times[row.transaction_id]) - row.referral_at
                ).total_seconds()
            )

    estimates = approx_payment_lag_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in estimates} == {
        source: len(lags) for source, lags in lags_by_source.items()
    }
    for source, count, *quantiles in estimates:
        sorted_lags = sorted(lags_by_source[source])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                sorted_lags[min_rank - 1]
                <= estimate
                <= sorted_lags[min(max_rank, count) - 1]
            )
