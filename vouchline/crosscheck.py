"""DuckDB reference queries for cross-checking the Spark analyses against a second engine.

Each query is a ``.sql`` file next to the code it checks, written for readability rather than scale.
It reads the raw tables through views of the same names, and may use the CTEs in ``plans/common_tables.sql``
and the macros below, invoked as ``@name(column)``. ``@report_stages`` inlines those CTEs again,
so that a query can rerun them on its own inputs.
"""

import re
from functools import cache
from pathlib import Path

from vouchline.functions.parsing import MISSING_TOKENS
from vouchline.schema import EXPORT_SCHEMAS, REFERRAL_UPDATES, REFERRALS, ColumnKind

_PACKAGE_DIR = Path(__file__).parent
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

SQL_MACROS = {
    "text": f"CASE WHEN $x NOT IN ({_MISSING_TOKENS_SQL}) THEN $x END",
    "number": r"""CASE WHEN regexp_full_match($x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})? *')
        AND try_cast(trim($x) AS DECIMAL(38, 18)) % 1 = 0
        THEN try_cast(try_cast(trim($x) AS DECIMAL(38, 18)) AS BIGINT) END""",
    "flag": "CASE lower($x) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "date": r"CASE WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d') THEN try_cast($x AS DATE) END",
    "instant": r"""CASE
        WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)?')
            THEN try_cast(rtrim($x, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
            THEN timezone('UTC', try_cast($x AS TIMESTAMPTZ)) END""",
    "month_first": r"""CASE WHEN regexp_full_match($x, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime($x, '%m/%d/%Y')::DATE END""",
    "day_first": r"""CASE WHEN regexp_full_match($x, '\d\d/\d\d/\d{4} \d\d:\d\d')
        THEN try_strptime($x, '%d/%m/%Y %H:%M') END""",
    "known": "($x IN (SELECT name FROM pg_timezone_names()))",
    "strip": r"regexp_replace($x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')",
    "title": r"""array_to_string(list_transform(regexp_extract_all($x, '\p{L}+|\P{L}+'),
        lambda run: upper(run[1]) || lower(run[2:])), '')""",
    "tidy": r"regexp_replace(@title($x), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')",
    "printed": "strftime($x, '%Y-%m-%d %H:%M:%S')",
    "month": "strftime($x, '%Y-%m')",
}

TYPED_TABLE_SQL = "typed_{name} AS (SELECT * REPLACE ({columns}) FROM {name})"
TABLE_CELLS_SQL = """SELECT '{name}' AS table_name, column_name, row_pos, @text(cell) AS value
    FROM {name} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))"""
SOURCE_COLUMNS_SQL = (
    "source_columns(table_name, column_name, kind, place) AS (VALUES {rows})"
)


def crosscheck_sql(name: str) -> str:
    """Return the complete DuckDB query for the analysis ``name``."""
    body = _read_sql(name).replace("@report_stages", _read_sql("common_tables"))
    return _expand_macros(f"WITH {_build_common_ctes()}\nSELECT * FROM (\n{body})")


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


@cache
def _build_common_ctes() -> str:
    """Build the shared CTEs: ``typed_<table>`` per export, ``cells``, ``source_columns`` and the report stages."""
    ctes = []
    for name, schema in (
        EXPORT_SCHEMAS | {REFERRAL_UPDATES: EXPORT_SCHEMAS[REFERRALS]}
    ).items():
        column_macros = {
            column: ColumnKind.TEXT if kind is ColumnKind.ZONE else kind
            for column, kind in schema.items()
        }
        columns = ", ".join(
            f"@{macro}({column}) AS {column}" for column, macro in column_macros.items()
        )
        ctes.append(TYPED_TABLE_SQL.format(name=name, columns=columns))
    ctes.append(
        f"cells AS ({' UNION ALL '.join(TABLE_CELLS_SQL.format(name=name) for name in EXPORT_SCHEMAS)})"
    )
    column_rows = (
        f"('{name}', '{column}', '{kind}', {position})"
        for name, schema in EXPORT_SCHEMAS.items()
        for position, (column, kind) in enumerate(schema.items())
    )
    ctes.append(SOURCE_COLUMNS_SQL.format(rows=", ".join(column_rows)))
    ctes.append(_read_sql("common_tables"))
    return ",\n".join(ctes)


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: _expand_macros(SQL_MACROS[match[1]].replace("$x", match[2])),
        sql,
    )
