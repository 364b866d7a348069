"""Read and write CSV files with a header row, comma delimiters, doubled-quote escaping and literal backslashes.

Files of any size are parsed by the rules in ``csv_records``. A file is either read in full or rejected.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    min_by,
)
from pyspark.sql.types import StructType

from vouchline.functions.columns import quote_name, quote_text
from vouchline.operators.frames import create_literal_df, union_all
from vouchline.schema import ROW_POS
from vouchline.sources.csv_records import (
    assemble_records,
    field_count,
    fields,
    is_blank,
    is_plain,
)
from vouchline.sources.filesystem import (
    check_safe_to_overwrite,
    exists,
    is_folder,
    list_sizes,
    literal_path,
)
from vouchline.workspace import materialize

# Error codes for malformed files, in order of reporting precedence.
TOO_LONG = "too_long"
OPEN_QUOTE = "open_quote"
ERROR_MESSAGES = {
    TOO_LONG: "a record has more fields than the header",
    OPEN_QUOTE: "a quote is left open",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Column metadata key that marks row positions as generated by the scan.
_SCANNED_METADATA_KEY = "assigned_by_scan"
# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_MAX_ROWS_PER_TASK = 2**33
# Row positions reserved per byte of a file: enough for every row of a split, even a compressed one.
_POSITIONS_PER_BYTE = 1024
# Spark returns the file name URI-encoded. Escape plus signs so that they are not decoded as spaces.
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed without losing or misaligning data."""


@dataclass(frozen=True)
class CsvFileInfo:
    """Header and validation result for one file. ``header`` is empty if the file has no records."""

    name: str
    header: tuple[str, ...]
    fault: str | None
    is_plain: bool


class CsvSource:
    """A CSV file or folder of CSV files, validated line by line.

    Files with only plain lines (see ``is_plain``) use Spark's built-in reader. Others, such as those with quoted line
    breaks, are parsed by ``assemble_records``. Both paths split a file across tasks and produce the same records.
    """

    def __init__(self, spark: SparkSession, path: str, multiline: bool = True):
        """Validate the files at ``path``. If ``multiline`` is False, every quote must close on the line it opens."""
        self.spark, self.path = spark, path
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no CSV input at {path}")
        self._sizes = list_sizes(spark, path)
        self._is_folder = is_folder(spark, path)

        line = col("line")
        lines = self._lines(list(self._sizes)).filter(~is_blank(line))
        infos = _summarize_files(
            lines,
            fields(min_by(line, ROW_POS)),
            field_count(line),
            bool_and(is_plain(line)),
        )
        if complex_files := [
            name for name in self._sizes if name in infos and not infos[name].is_plain
        ]:
            self._assembled = assemble_records(self._lines(complex_files), multiline)
            infos |= _summarize_files(
                self._assembled,
                min_by("fields", ROW_POS),
                array_size("fields"),
                lit(False),
            )
        self.files = [
            infos.get(name, CsvFileInfo(name, (), None, True)) for name in self._sizes
        ]

    def location(self, name: str) -> str:
        return f"{self.path}/{name}" if self._is_folder else self.path

    def rows(self, files: Sequence[CsvFileInfo], columns: Sequence[str]) -> DataFrame:
        """Return the data rows of ``files`` as ``_file``, ``row_pos`` and the leading fields, named ``columns``."""
        dfs = []
        column_defs = [f"{quote_name(name)} string" for name in columns]
        if plain_files := [
            file.name for file in files if file.is_plain and file.header
        ]:
            dfs.append(
                self._placed(
                    self.spark.read.csv(
                        self._paths(plain_files), ", ".join(column_defs), **_CSV_OPTIONS
                    )
                )
            )
        if complex_files := [file.name for file in files if not file.is_plain]:
            records = self._assembled.filter(col("file_name").isin(complex_files))
            # Safe to broadcast: one row per file.
            headers = broadcast(
                records.groupBy("file_name").agg(F.min(ROW_POS).alias(ROW_POS))
            )
            exprs = (
                f"nullif(get(fields, {index}), '') AS {quote_name(name)}"
                for index, name in enumerate(columns)
            )
            dfs.append(
                records.join(headers, ROW_POS, "left_anti").selectExpr(
                    "file_name AS _file", ROW_POS, *exprs
                )
            )
        schema = ", ".join(["_file string", f"{ROW_POS} bigint", *column_defs])
        return union_all(dfs or [create_literal_df(self.spark, [], schema)])

    def _paths(self, names: Sequence[str]) -> list[str]:
        return list(
            map(
                literal_path,
                (
                    [self.path]
                    if len(names) == len(self._sizes)
                    else map(self.location, names)
                ),
            )
        )

    def _lines(self, names: Sequence[str]) -> DataFrame:
        return self._placed(
            self.spark.read.text(self._paths(names), lineSep="\n")
        ).toDF("file_name", ROW_POS, "line")

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add ``_file`` and a ``row_pos`` that orders rows by file, split offset and read order within the task."""
        columns = list(map(quote_name, df.columns))
        pos_in_file = f"_metadata.file_block_start * {_POSITIONS_PER_BYTE} + monotonically_increasing_id() % {_MAX_ROWS_PER_TASK}"
        if len(self._sizes) == 1:
            return df.selectExpr(
                f"{quote_text(*self._sizes)} AS _file",
                f"{pos_in_file} AS {ROW_POS}",
                *columns,
            )

        offsets = accumulate(
            (
                size * _POSITIONS_PER_BYTE + _MAX_ROWS_PER_TASK
                for size in self._sizes.values()
            ),
            initial=0,
        )
        offset_rows = [
            {"_file": name, "_file_start": offset}
            for name, offset in zip(self._sizes, offsets)
        ]
        # Safe to broadcast: one row per file is smaller than the file listing Spark already holds to plan the scan.
        offsets_df = broadcast(
            create_literal_df(
                self.spark, offset_rows, "_file string, _file_start bigint"
            )
        )
        return (
            df.selectExpr(
                f"{_FILE_NAME_SQL} AS _file", f"{pos_in_file} AS _in_file", *columns
            )
            .join(offsets_df, "_file", "left")
            .selectExpr("_file", f"_file_start + _in_file AS {ROW_POS}", *columns)
        )


def scan_csv_raw(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or folder of part files as string columns, adding ``row_pos`` in file order.

    Empty and missing fields are null, and an empty file has no columns. Raises ``MalformedCsvError`` naming any file
    that is malformed or has a mismatched header. See ``CsvSource`` for ``multiline``.
    """
    source = CsvSource(spark, path, multiline)
    if not source.files:
        raise FileNotFoundError(f"There is no CSV file in {path}")
    header = next((file.header for file in source.files if file.header), ())
    errors = [
        f"{source.location(file.name)}: {error}"
        for file in source.files
        if (error := _find_file_error(file, header))
    ]
    if errors:
        raise MalformedCsvError("; ".join(errors))
    df = source.rows(source.files, _sanitize_column_names(header)).drop("_file")
    return df.withMetadata(ROW_POS, {_SCANNED_METADATA_KEY: True})


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv`` as strings, or with ``schema`` if given. Only empty fields are null."""
    schema = schema or spark.read.csv(literal_path(path), **_CSV_OPTIONS).schema
    # multiLine makes files unsplittable, which is acceptable because each part file was written by a single task.
    return spark.read.csv(
        literal_path(path), schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )


def may_read_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of ``df`` has the same name as a file at ``path``."""
    names = list_sizes(df.sparkSession, path)
    return bool(names) and any(
        unquote(file.rpartition("/")[2]) in names for file in df.inputFiles()
    )


def is_sequential(written: DataFrame, column: str) -> bool:
    """Return whether a ``column`` from ``read_csv`` increments by one within each file and increases across files."""
    number_expr = f"try_cast({quote_name(column)} AS bigint) AS number"
    df = written.selectExpr(
        "_metadata.file_name AS file_name",
        number_expr,
        "monotonically_increasing_id() AS place",
    )
    # Each file is read by a single task, so consecutive values have a constant offset from the generated row ID.
    offset = "try_subtract(number, place)"
    is_consecutive = expr(
        f"count({offset}) = count(*) AND min({offset}) = max({offset}) AS is_steady"
    )
    bounds = expr("min(number) AS low"), expr("max(number) AS high")
    file_stats = sorted(df.groupBy("file_name").agg(is_consecutive, *bounds).collect())
    return all(stats.is_steady for stats in file_stats) and all(
        a.high < b.low for a, b in pairwise(file_stats)
    )


def has_scan_positions(df: DataFrame) -> bool:
    """Return whether ``row_pos`` was generated by a CSV scan."""
    return _SCANNED_METADATA_KEY in df.schema[ROW_POS].metadata


def materialize_positions(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame scanned from CSV, for jobs that compare row positions across passes.

    Generated positions have a deterministic order, but their values depend on how files are assigned to tasks, which
    changes as executors are added or removed. Materializing also avoids reparsing the CSV on every pass.
    """
    return materialize(df) if has_scan_positions(df) else df


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite the folder ``path`` with one CSV file per partition, each with a header.

    Nulls are written as empty fields and booleans as ``True`` or ``False``. Reading the files in name order preserves
    row order. ``gzip`` enables compression. Gzip files are not splittable, so keep the partitions small.
    """
    columns = [
        (
            f"initcap(string({quote_name(name)})) AS {quote_name(name)}"
            if dtype == "boolean"
            else quote_name(name)
        )
        for name, dtype in df.dtypes
    ]
    check_safe_to_overwrite(df.sparkSession, path)
    writer = df.selectExpr(*columns).write.options(**(_GZIP_OPTIONS if gzip else {}))
    writer.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)


def _summarize_files(
    records: DataFrame, header_agg: Column, num_fields: Column, is_plain_agg: Column
) -> dict[str, CsvFileInfo]:
    """Build a ``CsvFileInfo`` per file from the given aggregates. A null ``num_fields`` indicates an unclosed quote."""
    # A file has few distinct field counts. Collecting them also lets Spark aggregate without sorting the lines.
    summaries = records.groupBy("file_name").agg(
        header_agg, collect_set(coalesce(num_fields, lit(0))), is_plain_agg
    )
    infos = {}
    for name, header, field_counts, all_plain in summaries.collect():
        error_code = (
            TOO_LONG
            if header and max(field_counts) > len(header)
            else OPEN_QUOTE if 0 in field_counts else None
        )
        infos[name] = CsvFileInfo(name, tuple(header or ()), error_code, all_plain)
    return infos


def _find_file_error(file: CsvFileInfo, expected_header: tuple[str, ...]) -> str | None:
    if any("\r" in name.replace("\r\n", "") for name in file.header):
        return "its lines end in a carriage return alone"
    if file.fault:
        return ERROR_MESSAGES[file.fault]
    return (
        None
        if file.header in ((), expected_header)
        else "the header differs from that of the first file"
    )


def _sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Return the header's column names, renaming any that are empty, duplicated or reserved."""
    counts = Counter(name.lower() for name in header)
    unique_names = (
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    )
    return [
        f"source_{name}" if name in (ROW_POS, "_file") else name
        for name in unique_names
    ]
