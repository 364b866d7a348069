"""Tests for CSV reading and writing, export discovery, and the batch tables."""

import csv
import gzip
import logging
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows
from tests.sample_data import (
    NAMES,
    to_dataframes,
    build_source_tables,
    create_df,
    write_csv_files,
    write_parquet,
)
from vouchline.plans.quality.deliveries import checked_export_load
from vouchline.schema import LEADS, ROW_POS, USERS
from vouchline.session import temporary_settings
from vouchline.sources.csv_files import (
    MalformedCsvError,
    read_csv,
    scan_csv_raw,
    write_csv,
)
from vouchline.sources.csv_lines import split_fields
from vouchline.sources.exports import Exports, load_available_tables, load_tables
from vouchline.sources.tables import (
    BatchTable,
    HistoryTable,
    UpsertTable,
    replace_table,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_STRINGS = [
    *NAMES,
    '"',
    '\\"',
    ",",
    " ",
    "\t",
    "a\rb",
    "a\r\nb",
    "\n",
    "null",
    "x" * 30_000,
]
VERSIONS_SCHEMA = "row_pos bigint, key string, id bigint"


def rows_in_file_order(df) -> list[tuple]:
    rows = sorted(df.collect(), key=lambda row: row[ROW_POS])
    assert len({row[ROW_POS] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, other) for text in EDGE_CASE_STRINGS for other in (text, None)] + [
        (None, None)
    ]
    write_csv(create_df(spark, rows, "a string, `b.c d` string"), str(tmp_path))
    assert rows_in_file_order(scan_csv_raw(spark, str(tmp_path))) == rows
    assert_same_rows(read_csv(spark, str(tmp_path)).collect(), rows)


@pytest.mark.parametrize("write", [write_csv, replace_table])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    output_path = tmp_path / "output [1]"
    unrelated_file = tmp_path / "notes.txt"
    write(spark.range(3), str(output_path))
    write(spark.range(2), str(output_path))
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


def test_write_csv_produces_standard_csv(spark, tmp_path):
    rows = [
        ('a "b", c\\', True, 10, 0.0),
        (" d ", False, None, 82.29),
        (None, None, 7, 100.0),
    ]
    write_csv(
        create_df(
            spark, rows, "text string, flag boolean, days bigint, share double"
        ).coalesce(1),
        str(tmp_path),
    )
    (part_file,) = tmp_path.glob("part-*")
    assert (
        part_file.read_text()
        == 'text,flag,days,share\n"a ""b"", c\\",True,10,0.0\n d ,False,,82.29\n,,7,100.0\n'
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_excel_csv_as_strings(spark, tmp_path, multiline):
    path = tmp_path / "from excel [1].csv"
    path.write_bytes(
        'id,name,row_pos\r\n007,"a,b",x\r\n\r\n1.0\r\n'.encode("utf-8-sig")
    )
    df = scan_csv_raw(spark, str(path), multiline)
    assert df.columns == [ROW_POS, "id", "name", "source_row_pos"]
    assert rows_in_file_order(df) == [("007", "a,b", "x"), ("1.0", None, None)]


def test_preserves_row_order_across_splits_and_files(spark, tmp_path):
    numbers = iter(range(10_000))
    for name, row_count in (
        ("part 9.csv", 4000),
        ("part 10.csv", 3),
        ("part 11.csv.gz", 3000),
        ("part 12 é%.csv", 2997),
    ):
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt"
        ) as file:
            file.write("n\n" + "".join(f"{next(numbers)}\n" for _ in range(row_count)))
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        df = scan_csv_raw(spark, str(tmp_path), multiline=False)
        assert df.rdd.getNumPartitions() > 6
        assert rows_in_file_order(df.repartition(3)) == [
            (str(number),) for number in range(10_000)
        ]


@pytest.mark.parametrize(
    "text",
    ["one line", "two\nlines", "many\n" * 3000],
    ids=["plain", "broken", "many splits"],
)
def test_splits_large_file_even_with_quoted_newlines(spark, tmp_path, text):
    rows = [
        (str(number), text if number == 1500 else 'say "hi"') for number in range(2000)
    ]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("n", "text"), *rows])
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        df = scan_csv_raw(spark, str(tmp_path / "large.csv"))
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert rows_in_file_order(df) == rows


@pytest.mark.parametrize(
    ("line", "fields"),
    [('5" nail,b', ('5" nail', "b")), ('5" nail,"b\nc"', ('5" nail', "b\nc"))],
)
def test_quote_in_unquoted_field_does_not_start_multiline_field(
    spark, tmp_path, line, fields
):
    (tmp_path / "large.csv").write_text("a,b\n" + f"{line}\n" * 2000)
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        assert (
            rows_in_file_order(scan_csv_raw(spark, str(tmp_path / "large.csv")))
            == [fields] * 2000
        )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("last", ["plain", 'str"ay'])
def test_handles_mixed_line_endings_and_skips_blank_lines(
    spark, tmp_path, multiline, last
):
    content = f'\r\n  \na,b\r\n1,x\n   \r\n2,"y"\r\n\n , \na,b\n#3,""\r\n4\n5,{last}'
    (tmp_path / "mixed.csv").write_bytes(content.encode())
    rows = [
        ("1", "x"),
        ("2", "y"),
        (" ", " "),
        ("a", "b"),
        ("#3", None),
        ("4", None),
        ("5", last),
    ]
    assert (
        rows_in_file_order(scan_csv_raw(spark, str(tmp_path / "mixed.csv"), multiline))
        == rows
    )


@pytest.mark.parametrize(
    ("line", "multiline", "problem"),
    [
        ('2,"y', True, "a quote is left open"),
        ('2,"y\n3,z"', False, "a quote is left open"),
        ("2,y,", True, "a record has more fields"),
        ('2,"y\n",z\n"', True, "a record has more fields"),
    ],
)
def test_malformed_csv_error_includes_file_name(
    spark, tmp_path, line, multiline, problem
):
    (tmp_path / "sound.csv").write_text("a,b\n1,x\n")
    (tmp_path / "damaged.csv").write_text(f"a,b\n1,x\n{line}\n" + "4,w\n" * 1000)
    with pytest.raises(MalformedCsvError, match=f"^[^;]*damaged.csv: {problem}[^;]*$"):
        scan_csv_raw(spark, str(tmp_path), multiline)


def test_header_mismatch_raises_but_empty_file_is_allowed(spark, tmp_path):
    for name, content in {
        "1.csv": "",
        "2.csv": "a,b\n1,2\n",
        "3.csv": "b,a\n2,1\n",
    }.items():
        (tmp_path / name).write_text(content)
    with pytest.raises(MalformedCsvError, match="3.csv: the header differs"):
        scan_csv_raw(spark, str(tmp_path))
    assert scan_csv_raw(spark, str(tmp_path / "1.csv")).columns == [ROW_POS]


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r3,4\r")
    with pytest.raises(
        MalformedCsvError, match="old.csv: its lines end in a carriage return"
    ):
        scan_csv_raw(spark, str(tmp_path))


def reference_parse_csv(content: str) -> tuple[str, list[list[str | None]]]:
    """Parse CSV with a character-level state machine and return the load outcome and records, excluding the header."""
    records, record, raw_record, state = [], [""], "", "start"
    for token in re.findall("\r\n|.", content, re.DOTALL):
        raw_record += token
        if token == '"' and state != "bare":
            record[-1] += token * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted" or token not in (",", "\n", "\r\n"):
            record[-1] += token
            state = "quoted" if state == "quoted" else "bare"
        elif token == ",":
            record, state = [*record, ""], "start"
        else:
            records += [record] * bool(raw_record.removesuffix(token).strip(" "))
            record, raw_record, state = [""], "", "start"
    if any(len(row) > len(records[0]) for row in records):
        return "too_long", []
    padded_rows = [
        [field or None for field in row] + [None] * (len(records[0]) - len(row))
        for row in records[1:]
    ]
    return ("open_quote", []) if state == "quoted" else ("loaded", padded_rows)


def test_fuzzed_files_are_fully_loaded_or_rejected(spark, tmp_path):
    rng, contents = random.Random(5), {}
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        ",",
        "\n",
        "\r\n",
        ',"",',
        ',"a,"""\n',
        '"',
        '"',
        "\t",
        "\r",
    ]
    (tmp_path / "in").mkdir()
    for i in range(300):
        body = "".join(
            rng.choices(tokens[: rng.randint(8, len(tokens))], k=rng.randrange(25))
        )
        contents[f"{i}.csv"] = (
            rng.choice(["", "a,b,c,d\n", 'a,"b",c,d,e\r\n']) + body + "\n"
        )
        (tmp_path / "in" / f"{i}.csv").write_bytes(
            contents[f"{i}.csv"].encode("utf-8-sig")
        )
    expected = {
        name: reference_parse_csv(content) for name, content in contents.items()
    }

    outcomes = checked_export_load(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    actual = {row.file_name: (row.outcome, []) for row in outcomes}
    for record in spark.read.parquet(str(tmp_path / "out")).orderBy(ROW_POS).collect():
        actual[record.file_name][1].append(record.fields)
    assert actual == expected
    assert {row.outcome for row in outcomes if row.row_count is None} == {
        "too_long",
        "open_quote",
    }


def test_rejects_table_present_as_both_csv_and_parquet(spark, tmp_path):
    tables = {USERS: build_source_tables()[USERS]}
    write_csv_files(tables, tmp_path)
    with pytest.raises(ValueError, match="user_logs.csv and .*user_logs.parquet"):
        load_tables(spark, write_parquet(tables, tmp_path), [USERS])


def test_missing_export_raises_or_is_skipped(spark, tmp_path, caplog):
    source_dir = write_csv_files({USERS: build_source_tables()[USERS]}, tmp_path)
    with pytest.raises(FileNotFoundError, match="lead_log.csv"):
        load_tables(spark, source_dir, [USERS, LEADS])
    with caplog.at_level(logging.WARNING):
        assert list(load_available_tables(spark, Path(source_dir))) == [USERS]
    assert "Skipping lead_log" in caplog.text
    with pytest.raises(FileNotFoundError):
        load_available_tables(spark, source_dir, [LEADS])


def test_missing_column_error_includes_column_name(spark):
    source = to_dataframes(
        spark, {USERS: build_source_tables()[USERS].drop_columns("homeclub")}
    )
    with pytest.raises(ValueError, match="user_logs.*homeclub"):
        Exports(spark, source, USERS).typed(USERS)


def test_split_fields_enforces_quoting_rules(spark):
    long_field = 'a""' * 50_000
    cases = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","",c\\,"""x"""': ["a,b", "", "c\\", '"x"'],
        f'"{long_field}"' + ",x" * 20_000: ['a"' * 50_000] + ["x"] * 20_000,
        **dict.fromkeys(['"open,b', 'a"b', '"a"b', ' "a"', '"a\\"b"', '"""']),
    }
    parsed_df = create_df(spark, zip(cases), "line string").select(
        "line", split_fields("line")
    )
    assert dict(parsed_df.collect()) == cases


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(2, spark.range(2))
    table.append(2, spark.range(50))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            10, spark.range(8).filter("id < 7 OR raise_error('stopped') IS NULL")
        )
    with pytest.raises(ValueError):
        table.append(1, spark.range(1))

    reopened_table = BatchTable(spark, str(tmp_path))
    assert reopened_table.batches == [2]
    reopened_table.append(10, spark.range(2, 5))
    assert BatchTable(spark, str(tmp_path)).batches == [2, 10]
    assert_same_rows(reopened_table.read().collect(), zip(range(5)))


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_upsert_table_keeps_latest_row_per_key(spark, tmp_path, snapshot_every):
    input_batches = [
        [(1, "a", 5), (2, "b", None), (3, None, 1)],
        [(4, "a", 4), (5, "b", 0), (6, None, 2)],
        [(7, "a", 5), (8, "c", 1), (9, "c", 2)],
        [(10, "b", None)],
        [(11, "c", 3), (6, None, 2)],
    ]
    for batch_id, rows in enumerate(input_batches):
        table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every)
        table.append(
            batch_id, table.newer(create_df(spark, rows, VERSIONS_SCHEMA), ["id"])
        )
    assert_same_rows(
        table.read().collect(), [(1, "a", 5), (5, "b", 0), (6, None, 2), (11, "c", 3)]
    )
    assert_same_rows(table.read_batches([4]).collect(), [(11, "c", 3)])


@pytest.mark.usefixtures("as_if_tables_were_large")
def test_history_table_compacts_into_sorted_runs_and_pushes_down_filters(
    spark, tmp_path, capsys
):
    rows = [
        (100 * batch_id + key, f"k{key}", batch_id)
        for batch_id in range(7)
        for key in range(batch_id, 60, batch_id**2 + 1)
    ]
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        history = HistoryTable(spark, str(tmp_path), "key", fan_in=2)
        history.append(
            batch_id,
            create_df(
                spark, [row for row in rows if row[2] == batch_id], VERSIONS_SCHEMA
            ),
        )
    matched_df = history.rows_for(6)
    assert_same_rows(
        matched_df.collect(), [row for row in rows if row[1] in ("k6", "k43")]
    )
    assert_same_rows(history.read().collect(), rows)

    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "0-3",
        "4-5",
        "batch=6",
    }
    buckets = [
        row["_bucket"]
        for row in pq.read_table(sorted(tmp_path.glob("runs/0-3/part-*"))).to_pylist()
    ]
    assert buckets == sorted(buckets)
    matched_df.explain("formatted")
    assert "PushedFilters: [In(_bucket" in capsys.readouterr().out
