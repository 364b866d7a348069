"""Ingestion and auditing of referral CSV files from clubs, which may have invalid headers or malformed lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from vouchline.functions.columns import quote_text
from vouchline.operators.cleaning import normalize_nulls
from vouchline.operators.frames import create_literal_df
from vouchline.operators.joins import skew_aware_join
from vouchline.schema import REFERRAL_COLUMNS, REFERRAL_LINES, ROW_POS
from vouchline.session import run_concurrently
from vouchline.sources.csv_files import ERROR_MESSAGES, CsvSource, materialize_positions
from vouchline.sources.csv_lines import (
    BAD_QUOTES,
    EMPTY,
    OK,
    SHORT,
    TOO_LONG,
    parse_file_headers,
    parse_lines,
)
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import BatchTable, replace_table
from vouchline.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

_EXPECTED_HEADER_SQL = f"array({', '.join(map(quote_text, REFERRAL_COLUMNS))})"
_IS_VALID_SQL = f"outcome IN ('{OK}', '{SHORT}')"
_IS_REJECTED_SQL = f"outcome IN ('{BAD_QUOTES}', '{TOO_LONG}')"


def _lines(spark: SparkSession, source: Source) -> DataFrame:
    return materialize_positions(
        Exports(spark, source, REFERRAL_LINES).raw(
            REFERRAL_LINES, "file_name", "line_text"
        )
    )


def referral_csv_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse each delivered file using its own header, load the valid records and quarantine malformed lines.

    Appends to the ``referrals`` and ``quarantine`` tables under ``target``. The load is idempotent: each table
    skips files it already contains. Returns every stored line with its outcome.
    """
    target = target or scratch_folder(spark, "csv-ingest")
    lines = _lines(spark, source)
    field_indexes_sql = f"transform({_EXPECTED_HEADER_SQL}, name -> int(array_position(header, name)) - 1) AS places"
    parsed = materialize(
        parse_lines(
            lines, parse_file_headers(lines).selectExpr("*", field_indexes_sql)
        ).selectExpr(
            ROW_POS,
            "file_name",
            "outcome",
            *(
                f"get(fields, places[{index}]) AS {name}"
                for index, name in enumerate(REFERRAL_COLUMNS)
            ),
            f"if({_IS_REJECTED_SQL}, line_text, NULL) AS line_text",
        )
    )
    tables = {
        "referrals": normalize_nulls(
            parsed.filter(_IS_VALID_SQL).drop("line_text"), columns=REFERRAL_COLUMNS
        ),
        "quarantine": parsed.filter(_IS_REJECTED_SQL).select(
            ROW_POS, "file_name", "outcome", "line_text"
        ),
    }
    referrals, quarantine = run_concurrently(
        spark,
        (
            partial(_append_new_files, df, f"{target}/{name}")
            for name, df in tables.items()
        ),
    )
    return referrals.unionByName(quarantine.drop("line_text"), allowMissingColumns=True)


def _append_new_files(rows: DataFrame, path: str) -> DataFrame:
    table = BatchTable(rows.sparkSession, path)
    if table.batches:
        loaded_files = (
            table.read().selectExpr("file_name", "true AS is_held").distinct()
        )
        rows = (
            skew_aware_join(rows, loaded_files, "file_name")
            .filter("is_held IS NULL")
            .drop("is_held")
        )
    table.append(len(table.batches), rows)
    return table.read()


def checked_export_load(
    spark: SparkSession, folder: str, target: str | None = None, multiline: bool = True
) -> DataFrame:
    """Load each CSV file in a folder all-or-nothing, and report every rejected file with its error.

    Overwrites the table at ``target`` with the records of the valid files: ``file_name``, ``row_pos``, the file's
    ``header``, and a ``fields`` array of the same length, with missing values and absent fields as null. Returns one
    row per file with its ``outcome`` and, if it was loaded, summary metrics of the stored records.
    """
    csv_source = CsvSource(spark, folder, multiline)
    for file in csv_source.files:
        if file.fault:
            log.error(
                "Rejected %s: %s",
                csv_source.location(file.name),
                ERROR_MESSAGES[file.fault],
            )
    file_metadata = [
        {"file_name": file.name, "header": file.header, "fault": file.fault}
        for file in csv_source.files
    ]
    files_df = create_literal_df(
        spark, file_metadata, "file_name string, header array<string>, fault string"
    )

    valid_files = [file for file in csv_source.files if not file.fault]
    columns = [
        f"field_{index}"
        for index in range(max([1, *(len(file.header) for file in valid_files)]))
    ]
    rows = normalize_nulls(
        csv_source.rows(valid_files, columns), columns=columns
    ).withColumnRenamed("_file", "file_name")
    fields_sql = f"slice(array({', '.join(columns)}), 1, size(header)) AS fields"
    records = rows.join(broadcast(files_df), "file_name").selectExpr(
        "file_name", ROW_POS, "header", fields_sql
    )

    metrics = {
        "row_count": "count(*)",
        "null_cells": "sum(size(fields) - size(array_compact(fields)))",
        "text_length": "sum(length(array_join(fields, '')))",
    }
    stored_by_file = replace_table(records, target, "checked-exports").groupBy(
        "file_name"
    )
    totals = stored_by_file.agg(
        *(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items())
    )
    return files_df.join(totals, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(fault, 'loaded') AS outcome",
        *(
            f"if(fault IS NULL, coalesce({name}, 0), NULL) AS {name}"
            for name in metrics
        ),
    )


def csv_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each delivered file's header against the expected columns, and count its lines by parse outcome."""
    lines = _lines(spark, source)
    headers = parse_file_headers(lines)
    header_checks = headers.selectExpr(
        "file_name",
        f"header = {_EXPECTED_HEADER_SQL} AS header_matches",
        f"array_join(array_except({_EXPECTED_HEADER_SQL}, header), ',') AS absent_columns",
        f"array_join(filter(header, name -> NOT array_contains({_EXPECTED_HEADER_SQL}, name)), ',') AS extra_columns",
    )
    line_counts = (
        parse_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            expr(f"count_if(outcome = '{OK}') AS ok_lines"),
            expr(f"count_if(outcome = '{SHORT}') AS short_lines"),
            expr(f"count_if({_IS_REJECTED_SQL}) AS rejected_lines"),
            expr(f"count_if(outcome = '{EMPTY}') AS empty_lines"),
        )
    )
    return header_checks.join(line_counts, "file_name")
