"""Row-level cleaning: null normalization, type parsing and column renaming."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame

from vouchline.functions.columns import quote_name, quote_text
from vouchline.functions.parsing import MISSING_TOKENS, PARSERS
from vouchline.schema import ColumnKind


def normalize_nulls(
    df: DataFrame,
    null_tokens: Iterable[str] = MISSING_TOKENS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replace exact matches of ``null_tokens`` with null in ``columns`` (by default, all string columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    null_tokens = list(null_tokens)
    if not null_tokens:
        return df
    tokens_sql = ", ".join(map(quote_text, null_tokens))
    max_bytes = max(len(token.encode()) for token in null_tokens)

    def nullify_sql(column: str) -> str:
        # Most values are longer than any token, so checking the length first avoids hashing them.
        return f"if(octet_length({column}) <= {max_bytes} AND {column} IN ({tokens_sql}), NULL, {column}) AS {column}"

    return df.selectExpr(
        *(
            nullify_sql(quote_name(name)) if name in columns else quote_name(name)
            for name in df.columns
        )
    )


def apply_types(
    df: DataFrame,
    kinds: Mapping[str, ColumnKind],
    formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each string column according to its kind. Missing and unparseable values become null; no row is dropped.

    ``formats`` gives a fallback format for date and timestamp columns. Already typed columns are left unchanged.
    """

    def parse(name: str) -> Column:
        return (
            PARSERS[kinds[name]](name, formats[name])
            if formats and name in formats
            else PARSERS[kinds[name]](name)
        )

    parsed_cols = {
        name: parse(name)
        for name, dtype in df.dtypes
        if dtype == "string" and kinds.get(name) in PARSERS
    }
    return normalize_nulls(df.withColumns(parsed_cols) if parsed_cols else df)


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named by the keys of ``mapping`` and rename them to its values."""
    return df.selectExpr(
        *(f"{quote_name(old)} AS {quote_name(new)}" for old, new in mapping.items())
    )
