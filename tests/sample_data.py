"""Small test tables. All names, phone numbers and IDs are synthetic, and the data quality issues are intentional."""

import csv
import io
import math
import os
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    REFERRAL_COLUMNS,
    REFERRAL_LINES,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    USER_SAVES,
    USERS,
)

type Tables = dict[str, pa.Table]

MISSING = [None, "", "null", "NULL", "N/A", "nan", "#N/A N/A"]
NAMES = [
    "Ana",
    'Bo "B" Berg',
    "Cy, Jr.",
    " padded ",
    "back\\slash\\",
    "Zoë 🏋",
    "ｚ",
    "two\nlines",
    "#1",
    "Null",
]
CLUBS = ["NORTH PARK", "North Park ", "O'QUAY, EAST", "LUMÉ"]
ZONES = ["Asia/Jakarta"] * 6 + [
    "America/New_York",
    "Australia/Sydney",
    "Asia/Kathmandu",
    "UTC",
]
INVALID_ZONES = ["Mars/Base", "+07:00", "asia/jakarta", "Asia/Jakarta "]
INVALID_TIMESTAMPS = [
    "not set",
    "10:15:00",
    "2025-02-30T00:00:00Z",
    "0000-00-00 00:00:00",
    "04/06/2026 09:30",
]
# Covers a DST gap in New York, month ends in several time zones, and dates on both sides of the models' cutoff.
BOUNDARY_DATES = [
    datetime(2025, 3, 9),
    datetime(2025, 3, 31),
    datetime(2025, 12, 31),
    datetime(2026, 2, 28),
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def build_raw_table(
    columns: Iterable[str], rows: Sequence[Mapping[str, str | None]]
) -> pa.Table:
    """Build a table of string columns with an increasing, non-contiguous ``row_pos``. Omitted values are null."""
    positions = pa.array([index * index + 7 for index in range(len(rows))], pa.int64())
    arrays = {
        name: pa.array([row.get(name) for row in rows], pa.string()) for name in columns
    }
    return pa.table({ROW_POS: positions, **arrays})


def build_source_tables(**rows: Sequence[Mapping[str, str | None]]) -> Tables:
    """Build all seven export tables, leaving a table empty if no rows are given for it."""
    return {
        name: build_raw_table(columns, rows.get(name, []))
        for name, columns in EXPORT_SCHEMAS.items()
    }


def to_dataframes(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(table) for name, table in tables.items()}


def write_parquet(tables: Tables, output_dir: Path) -> str:
    """Write each table to Parquet with its rows shuffled, since ordering must depend only on ``row_pos``."""
    for name, table in tables.items():
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(pa.array(shuffled_indices, pa.int64())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_csv_files(tables: Tables, output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    for name in tables.keys() & EXPORT_SCHEMAS.keys():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                list(EXPORT_SCHEMAS[name]),
                extrasaction="ignore",
                lineterminator="\n",
            )
            writer.writeheader()
            writer.writerows(tables[name].to_pylist())
    return str(output_dir)


def write_inbox_file(
    inbox: Path, table_name: str, file_number: int, rows: pa.Table
) -> None:
    """Write one Parquet file to an inbox, setting its mtime so that files are processed in ``file_number`` order."""
    temp_path = inbox / table_name / f"_delivery-{file_number}.parquet"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_number,) * 2)
    temp_path.rename(temp_path.with_name(temp_path.name.removeprefix("_")))


def split_table(table: pa.Table, num_slices: int) -> list[pa.Table]:
    slice_size = math.ceil(len(table) / num_slices)
    return [table.slice(index * slice_size, slice_size) for index in range(num_slices)]


class _DirtyDataGenerator(random.Random):
    """Generates partly malformed values from small pools, producing duplicate keys and sort-order ties."""

    def key(self, prefix: str, cardinality: int, hot_share: float = 0.0) -> str:
        number = 0 if self.random() < hot_share else self.randrange(cardinality)
        return self.choices(
            [f"{prefix}{number}", f"{prefix.upper()}{number}", f"{prefix}{number} "],
            [98, 1, 1],
        )[0]

    def number(self, value: int) -> str:
        variants = [
            f"{value}",
            f"{value}.0",
            f" 00{value}",
            f"+{value}e0",
            f"{value}.5",
            f"id{value}",
        ]
        return self.choices(variants, [30, 1, 1, 1, 1, 1])[0]

    def flag(self, true_probability: float) -> str:
        value = "true" if self.random() < true_probability else "false"
        return self.choices([value, value.upper(), f"{value} ", "yes"], [20, 20, 1, 1])[
            0
        ]

    def label(self, *labels: str) -> str:
        label = self.choice(labels)
        return self.choices(
            [label, label.swapcase(), f" {label}", f"{label}\t"], [20, 1, 1, 1]
        )[0]

    def zone(self) -> str:
        return self.choice(INVALID_ZONES if self.random() < 0.08 else ZONES)

    def instant(self) -> str:
        timestamp = self.choice(BOUNDARY_DATES) + timedelta(
            minutes=5 * self.randrange(600)
        )
        variants = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
            f"{timestamp:%Y-%m-%d %H:%M:%S}.0000019",
            f"{timestamp + timedelta(hours=7):%Y-%m-%dT%H:%M:%S}.971+07:00",
            f"{timestamp - timedelta(hours=3.5):%Y-%m-%dT%H:%M:%S}-03:30",
            f"{timestamp:%Y-%m-%d}",
            self.choice(INVALID_TIMESTAMPS),
        ]
        return self.choices(variants, [30, 2, 2, 2, 1, 1])[0]

    def rows(self, count: int, row_factory: Callable[[], dict]) -> list[dict]:
        """Generate ``count`` rows, injecting missing values and duplicate rows."""
        rows = []
        while len(rows) < count:
            new_row = {
                name: self.choice(MISSING) if self.random() < 0.03 else value
                for name, value in row_factory().items()
            }
            rows.append(self.choice(rows) if rows and self.random() < 0.04 else new_row)
        return rows

    def referral(self, ids: int = 4000) -> dict:
        return {
            "referral_at": self.instant(),
            "referral_id": self.key("r", ids),
            "referee_id": self.key("u", 2500),
            "referee_name": self.choice(NAMES),
            "referee_phone": self.key("p", 20_000, hot_share=0.4),
            "referral_reward_id": self.choice(
                [None, self.number(self.randrange(1, 7))]
            ),
            "referral_source": self.label(
                "User Sign Up", "Draft Transaction", "Lead", "b2b café's"
            ),
            "referrer_id": self.key("u", 900, hot_share=0.4),
            "transaction_id": self.key("t", 3000, hot_share=0.3),
            "updated_at": self.instant(),
            "user_referral_status_id": self.number(
                self.choice([1, 2, 2, 2, 3, 4, 5, 6, 9])
            ),
        }

    def csv_line(self, header: Sequence[str]) -> str:
        referral = self.referral()
        fields = [(referral.get(name) or "NA").replace("\n", " ") for name in header]
        fields = self.choices([fields, fields[:-2], [*fields, ""]], [10, 1, 1])[0]
        line = io.StringIO()
        csv.writer(
            line,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return self.choices(
            [line.getvalue(), "", f'"{line.getvalue()}', 'a"b,c', '"",""""'],
            [16, 1, 1, 1, 1],
        )[0]


@cache
def awkward_tables(seed: int = 7) -> Tables:
    """Generate all tables with every kind of data quality issue and with keys skewed enough to be split across tasks."""
    generator = _DirtyDataGenerator(seed)
    rewards = [
        ("1", "10 days"),
        ("2", "0 days"),
        ("3", "towel"),
        ("4", "-2.5 days"),
        ("4.0", "60 Days"),
        ("x", "9"),
    ]
    statuses = [
        "Menunggu",
        "Berhasil",
        "Tidak Berhasil",
        " BERHASIL\t",
        "on-hold",
        "null",
    ]
    tables = build_source_tables(
        **{
            REFERRALS: generator.rows(2400, generator.referral),
            REWARDS: [
                {"id": key, "reward_value": value, "created_at": generator.instant()}
                for key, value in rewards
            ],
            STATUSES: [
                {"id": str(key), "description": status}
                for key, status in [*enumerate(statuses, 1), (5, "menunggu")]
            ],
            REWARD_LOGS: generator.rows(4500, lambda: _generate_reward_log(generator)),
            TRANSACTIONS: generator.rows(
                3500, lambda: _generate_transaction(generator)
            ),
            USERS: generator.rows(2400, lambda: _generate_user(generator)),
            LEADS: generator.rows(2400, lambda: _generate_lead(generator)),
        }
    )
    updates = build_raw_table(
        REFERRAL_COLUMNS, generator.rows(400, lambda: generator.referral(ids=600))
    )
    batch_numbers = pa.array(
        [generator.choice([1, 3]) for _ in range(len(updates))], pa.int32()
    )
    return (
        tables
        | _build_warehouse_tables()
        | {
            REFERRAL_UPDATES: updates.add_column(1, "batch_no", batch_numbers),
            REFERRAL_LINES: _generate_raw_lines(generator),
            USER_SAVES: build_raw_table(
                ["user_log_id", "saved_at"],
                generator.rows(4500, lambda: _generate_save_event(generator)),
            ),
        }
    )


def empty_tables() -> Tables:
    return {name: table.slice(0, 0) for name, table in awkward_tables().items()}


def _generate_reward_log(generator: _DirtyDataGenerator) -> dict:
    return {
        "id": generator.number(generator.randrange(20_000)),
        "user_referral_id": generator.key("r", 4200, hot_share=0.34),
        "source_transaction_id": generator.key("t", 3000, hot_share=0.5),
        "created_at": generator.instant(),
        "is_reward_granted": generator.flag(0.7),
    }


def _generate_transaction(generator: _DirtyDataGenerator) -> dict:
    return {
        # One transaction ID is duplicated hundreds of times, but it differs from the hot key on the referrals side.
        "transaction_id": (
            "t2"
            if generator.random() < 0.2
            else generator.key("t", 3000, hot_share=0.0005)
        ),
        "transaction_status": generator.label("PAID", "PAID", "PAID", "HALF_PAID"),
        "transaction_at": generator.instant(),
        "transaction_location": generator.choice(CLUBS),
        "timezone_transaction": generator.zone(),
        "transaction_type": generator.label("NEW", "NEW", "NEW", "RE-ENTRY"),
    }


def _generate_user(generator: _DirtyDataGenerator) -> dict:
    return {
        "id": generator.number(generator.randrange(4000)),
        "user_id": generator.key("u", 900, hot_share=0.4),
        "name": generator.choices(NAMES, [80] + [1] * 9)[0],
        "phone_number": generator.choice(["p0", None, generator.key("p", 900)]),
        "homeclub": generator.choices(CLUBS, [12, 1, 1, 1])[0],
        "timezone_homeclub": generator.zone(),
        "membership_expired_date": generator.choices(
            ["2027-01-01", "2025-04-01", "1/11/2027"], [12, 2, 1]
        )[0],
        "is_deleted": generator.flag(0.1),
    }


def _generate_save_event(generator: _DirtyDataGenerator) -> dict:
    return {
        "user_log_id": generator.number(generator.randrange(4000)),
        "saved_at": generator.instant(),
    }


def _generate_lead(generator: _DirtyDataGenerator) -> dict:
    return {
        "id": generator.number(generator.randrange(4000)),
        "lead_id": generator.key("u", 2500, hot_share=0.4),
        "source_category": generator.label("Online", "Offline", "call-centre"),
        "created_at": generator.instant(),
        "preferred_location": generator.choice(CLUBS),
        "timezone_location": generator.zone(),
        "current_status": generator.label("Opened", "Visit Booked", "Won"),
    }


def _generate_raw_lines(generator: _DirtyDataGenerator) -> pa.Table:
    headers = {
        "usual.csv": REFERRAL_COLUMNS,
        "marked.csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}referral_at",
            *REFERRAL_COLUMNS[1:],
        ],
        "reordered.csv": REFERRAL_COLUMNS[:2:-1],
        "null": ["campaign", "referee_id", *REFERRAL_COLUMNS, "campaign", ""],
    }
    lines = [("header_only.csv", "referral_id"), ("blank.csv", ""), ("blank.csv", "x")]
    lines += [(file, ",".join(header)) for file, header in headers.items()]
    lines += [
        (file, generator.csv_line(headers[file]))
        for file in generator.choices(list(headers), [6, 1, 1, 1], k=1200)
    ]
    return build_raw_table(
        ["file_name", "line_text"],
        [{"file_name": file, "line_text": text} for file, text in lines],
    )


def _build_warehouse_tables() -> Tables:
    order_dates = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31),
        None,
        datetime(2025, 3, 9, 2, 30),
    ]
    return {
        "customer": pa.table(
            {"c_custkey": [9, 10, 2**53, 2**53 + 1], "c_name": ["b", "N/A", "B", None]}
        ),
        "orders": pa.table(
            {"o_totalprice": [0.0, -0.0, math.nan, 1.5], "o_orderdate": order_dates}
        ),
        "lineitem": pa.table({"l_linenumber": pa.array([None, None], pa.int32())}),
        "events": pa.table({"value": [math.inf, -2.0], "props": ["", "null"]}),
    }
