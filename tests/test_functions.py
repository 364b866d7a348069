"""Example-based and property-based tests for the scalar functions."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, lit

from tests.sample_data import create_df
from vouchline import functions as V
from vouchline.functions.columns import is_one_of
from vouchline.functions.times import epoch_micros, from_epoch_micros, zone_names

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in create_df(spark, zip(values), f"x {data_type}")
        .select(function("x"))
        .collect()
    ]


CASES = {
    V.missing_to_null: {
        **dict.fromkeys(
            [
                "",
                "null",
                "NULL",
                "None",
                "NA",
                "N/A",
                "n/a",
                "<NA>",
                "#NA",
                "#N/A",
                "#N/A N/A",
                None,
            ]
        ),
        **dict.fromkeys(
            ["NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
        ),
        "Null": "Null",
        " null": " null",
        " ": " ",
    },
    V.parse_boolean: {
        "true": True,
        "FALSE": False,
        "tRuE": True,
        **dict.fromkeys(["yes", "1", "t", "true ", None]),
    },
    V.parse_numeric: {
        **dict.fromkeys(
            ["7", "007", "+7", "7.0", "7e0", " 7 ", "70e-1", ".7E+1", "7." + "0" * 50],
            7,
        ),
        **dict.fromkeys(["7.5", "7,0", "0x7", "7d", "٧", "7\n", "", "."]),
        **dict.fromkeys(["1e-50", "1e-999999999", "7." + "0" * 40 + "1"]),
        "-0.0": 0,
        "1e18": 10**18,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "9223372036854775808": None,
    },
    V.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2024-2-9",
                "2024",
                "9/2/2024",
                "2024-02-29 ",
                "2024-02-29T00",
                "0000-01-01",
            ]
        ),
    },
    V.parse_utc_timestamp: {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.9999999": datetime(2025, 3, 9, 2, 30, 0, 999_999),
        "2025-03-09T02:30:00+07:00": datetime(2025, 3, 8, 19, 30),
        "2025-03-09T02:30:00.5-00:30": datetime(2025, 3, 9, 3, 0, 0, 500_000),
        **dict.fromkeys(
            [
                "10:15:00",
                "2025-03-09T24:00:00Z",
                "2025-02-30",
                "2025-03-09T02:30",
                "2025-03-09Z",
                "now",
            ]
        ),
    },
    V.extract_int: {
        "10 days": 10,
        "-5 days": 5,
        "1.5 days": 1,
        "a 045 b 2": 45,
        "towel": None,
        "9" * 30: None,
    },
    V.title_case: {
        "PAID": "Paid",
        "RE-JOIN": "Re-Join",
        "o'neil": "O'Neil",
        "a1b": "A1B",
        " éTÉ\t": " Été\t",
        None: None,
    },
    V.tidy: {
        " TIDAK berhasil\t": "Tidak Berhasil",
        "\N{NO-BREAK SPACE}new\n": "New",
        " ": "",
        None: None,
    },
    V.strip_or_empty: {"\t a b ": "a b", None: ""},
    V.is_known_zone: {
        **dict.fromkeys(["Asia/Jakarta", "UTC"], True),
        **dict.fromkeys(
            ["asia/jakarta", "Asia/Jakarta ", "+07:00", "Z", "PST", "Mars/Base"], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_accepts_column_expressions(spark, function):
    cases = CASES[function]
    assert evaluate(
        spark, lambda column: function(concat(column, lit(""))), cases
    ) == list(cases.values())


def test_is_one_of_matches_special_characters_literally(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "\\u0041"]
    assert evaluate(spark, lambda column: is_one_of(column, texts), [*texts, "A"]) == [
        True
    ] * 4 + [False]


def test_nullable_int_casts_to_string_without_decimals(spark):
    assert evaluate(
        spark,
        lambda column: V.nullable_int(column).cast("string"),
        [10.0, None],
        "double",
    ) == ["10", None]


def test_label_is_ignores_case_and_padding_and_never_returns_null(spark):
    actual = evaluate(
        spark,
        lambda column: V.label_is(column, "Paid"),
        ["PAID", " pAid\t", "NEW", "unpaid", None],
    )
    assert actual == [True, True, False, False, False]


@few_examples
@given(st.lists(st.text("abXYéÉñ 1-'_\t", max_size=12), min_size=40, max_size=40))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, V.title_case, texts) == [text.title() for text in texts]


@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,20}(\.[05]{0,4})?(e-?[0-9])?", fullmatch=True),
        min_size=20,
        max_size=20,
    )
)
def test_parse_numeric_matches_python_decimal(spark, numeric_strings):
    decimals = [Decimal(text) for text in numeric_strings]
    expected = [
        int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        for value in decimals
    ]
    assert evaluate(spark, V.parse_numeric, numeric_strings) == expected


@few_examples
@given(st.lists(st.datetimes(), min_size=20, max_size=20))
def test_epoch_micros_round_trip_is_exact(spark, timestamps):
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, epoch_micros, timestamps, "timestamp_ntz") == micros
    assert evaluate(spark, from_epoch_micros, micros, "bigint") == timestamps


def test_to_local_time_uses_per_row_time_zone(spark):
    utc_times = [
        datetime(2024, 4, 30, 16, 30),
        datetime(2025, 3, 8, 19, 30),
        datetime(2025, 11, 2, 6, 30),
    ]
    zones = ["Asia/Jakarta", "Asia/Makassar", "America/New_York", "Asia/Kathmandu"]
    df = create_df(
        spark,
        [(ts, zone) for ts in utc_times for zone in zones],
        "at timestamp_ntz, zone string",
    )
    for ts, zone, local_time in df.withColumn(
        "local", V.to_local_time("at", "zone")
    ).collect():
        assert local_time == ts.replace(tzinfo=timezone.utc).astimezone(
            ZoneInfo(zone)
        ).replace(tzinfo=None)


def test_to_local_time_converts_known_zones_and_returns_null_otherwise(spark):
    noon = expr("TIMESTAMP_NTZ '2025-01-01 12:00:00'")
    local_times = evaluate(
        spark,
        lambda zone: V.to_local_time(noon, zone),
        [*zone_names(), "Mars/Base", "+07:00", None],
    )
    assert all(local_times[:-3]) and local_times[-3:] == [None] * 3
    hours = {zone: ts.hour for zone, ts in zip(zone_names(), local_times)}
    assert (hours["ROC"], hours["EST"], hours["Asia/Jakarta"]) == (
        20,
        7,
        19,
    ) and "PST" not in hours


def test_custom_datetime_format_is_a_strict_fallback(spark):
    date_cases = {
        "9/2/2024": date(2024, 9, 2),
        "02/29/2024": date(2024, 2, 29),
        "2024-03-01": date(2024, 3, 1),
    }
    date_cases |= dict.fromkeys(
        [
            "13/2/2024",
            "2/29/2023",
            "9/2/24",
            " 9/2/2024",
            "9/2/2024\n",
            "9/2/0000",
            "",
            None,
        ]
    )
    assert evaluate(
        spark, lambda column: V.parse_date(column, "M/d/yyyy"), list(date_cases)
    ) == list(date_cases.values())
    timestamp_cases = {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "2024-03-01": datetime(2024, 3, 1),
    }
    timestamp_cases |= dict.fromkeys(
        [
            "9/02/2024 09:30",
            "02/13/2024 09:30",
            "09/02/2024 24:00",
            "09/02/2024 09:30:00",
        ]
    )
    parsed = evaluate(
        spark,
        lambda column: V.parse_utc_timestamp(column, "dd/MM/yyyy HH:mm"),
        list(timestamp_cases),
    )
    assert parsed == list(timestamp_cases.values())
    with pytest.raises(ValueError, match="MMM"):
        V.parse_date("text", "d MMM yyyy")


def test_format_timestamp_truncates_fractional_seconds(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 38, 971_000), datetime(2025, 1, 1), None]
    assert evaluate(spark, V.format_timestamp, timestamps, "timestamp_ntz") == [
        "2025-03-09 02:30:38",
        "2025-01-01 00:00:00",
        None,
    ]
