"""Load the referral programme's tables from a folder of Parquet or CSV files, or from DataFrames."""

import logging
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.cleaning import apply_types, normalize_nulls
from vouchline.schema import EXPORT_SCHEMAS, ROW_POS, SOURCE_SCHEMAS, ColumnKind
from vouchline.session import run_concurrently
from vouchline.sources.csv_files import scan_csv_raw
from vouchline.sources.filesystem import exists, is_same_path, literal_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportFolder:
    """A folder containing ``<table>.parquet`` or ``<table>.csv`` for each table.

    Disable ``multiline`` if no field contains a line break, so that two stray quotes cannot merge the rows between them.
    """

    path: str
    multiline: bool = True


# An ExportFolder, a folder path, or a mapping of table name to raw DataFrame.
type Source = ExportFolder | str | os.PathLike[str] | Mapping[str, DataFrame]
# Fallback formats for date and timestamp values that are not in the default format, keyed by table and column.
type Layouts = Mapping[str, Mapping[str, str]]


def _as_export_folder(source: Source) -> ExportFolder:
    return (
        source if isinstance(source, ExportFolder) else ExportFolder(os.fspath(source))
    )


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load one table as stored. ``row_pos`` is generated for CSV; Parquet files and DataFrames must supply it."""
    if isinstance(source, Mapping):
        if name not in source:
            raise FileNotFoundError(f"The table {name} was not supplied")
        return source[name]
    folder = _as_export_folder(source)
    stem = f"{folder.path.rstrip('/')}/{name}"
    has_parquet = exists(spark, f"{stem}.parquet")
    has_csv = exists(spark, f"{stem}.csv")
    if has_parquet and has_csv:
        raise ValueError(
            f"Both {stem}.csv and {stem}.parquet exist; keep only the current one"
        )
    if has_parquet:
        return spark.read.parquet(literal_path(f"{stem}.parquet"))
    if has_csv:
        return scan_csv_raw(spark, f"{stem}.csv", folder.multiline)
    raise FileNotFoundError(f"Neither {stem}.csv nor {stem}.parquet exists")


def load_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = EXPORT_SCHEMAS
) -> dict[str, DataFrame]:
    """Load the named raw tables. A missing table raises ``FileNotFoundError`` naming the expected file."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark, (partial(load_table, spark, source, name) for name in names)
            ),
        )
    )


def load_available_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = EXPORT_SCHEMAS
) -> dict[str, DataFrame]:
    """Load the named raw tables, skipping missing ones. Raises ``FileNotFoundError`` only if all are missing."""

    def load_or_skip(name: str) -> DataFrame | None:
        try:
            return load_table(spark, source, name)
        except FileNotFoundError as exc:
            log.warning("Skipping %s: %s", name, exc)
            return None

    names = list(names)
    loaded = zip(
        names, run_concurrently(spark, (partial(load_or_skip, name) for name in names))
    )
    tables = {name: df for name, df in loaded if df is not None}
    if not tables:
        raise FileNotFoundError(f"None of the tables {', '.join(names)} was found")
    return tables


class Exports:
    """Access to a set of source tables as raw strings, cleaned strings or typed columns."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        *names: str,
        layouts: Layouts | None = None,
    ):
        """Load ``names``, or all seven exports by default. Tables may be raw, or typed by ``typed_tables_load``."""
        self.spark = spark
        self._source = source
        self.layouts = layouts or {}
        for table, columns in self.layouts.items():
            for column in columns:
                if EXPORT_SCHEMAS.get(table, {}).get(column) not in (
                    ColumnKind.DATE,
                    ColumnKind.INSTANT,
                ):
                    raise ValueError(
                        f"{table}.{column} is no date or instant column, so it takes no layout"
                    )
        self.tables = load_tables(spark, source, names or EXPORT_SCHEMAS)

    def raw(self, name: str, *columns: str) -> DataFrame:
        """Select ``row_pos`` and ``columns`` (default: all expected columns), casting source columns to string."""
        df = self._stored(name, *columns)
        schema = SOURCE_SCHEMAS.get(name, {})
        columns_to_cast = [
            column
            for column, dtype in df.dtypes
            if dtype != "string" and column in schema
        ]
        return (
            df.withColumns(
                {column: df[column].cast("string") for column in columns_to_cast}
            )
            if columns_to_cast
            else df
        )

    def text(self, name: str, *columns: str) -> DataFrame:
        """Like ``raw``, with missing values normalized to null."""
        return normalize_nulls(self.raw(name, *columns))

    def typed(self, name: str, *columns: str) -> DataFrame:
        """Like ``text``, with numbers, booleans, dates and timestamps parsed. Unparseable values become null."""
        return apply_types(
            self._stored(name, *columns), SOURCE_SCHEMAS[name], self.layouts.get(name)
        )

    def check_apart(self, target: str) -> None:
        """Raise ``ValueError`` if the output folder ``target`` is the folder these tables are read from."""
        if not isinstance(self._source, Mapping) and is_same_path(
            self.spark, _as_export_folder(self._source).path, target
        ):
            raise ValueError(
                f"{target} holds the exports themselves; choose another folder"
            )

    def _stored(self, name: str, *columns: str) -> DataFrame:
        df = self.tables[name]
        required_columns = [ROW_POS, *(columns or SOURCE_SCHEMAS[name])]
        missing_columns = [
            column for column in required_columns if column not in df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"The table {name} lacks the expected columns: {', '.join(missing_columns)}"
            )
        return df.selectExpr(*dict.fromkeys(required_columns))
