"""Deduplication and top-N selection per group.

All of these reduce rows map-side before the shuffle, so a skewed key that holds a third of a table costs no more
than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from vouchline.functions.columns import quote_name
from vouchline.schema import ROW_POS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] = (ROW_POS,),
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, breaking ties by the lowest ``tie_break``.

    Null ordering values rank last and null keys form one group. The ``tie_break`` columns must be integers.
    ``count_as`` names an added column with the group's row count. Every column of ``df`` is shuffled,
    so select only the required columns first.
    """
    payload_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *tie_break}
    ]
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    unary_ops = dict.fromkeys(df.columns, "") | dict.fromkeys(tie_break, "~")
    struct_fields = ", ".join(
        f"{unary_ops[name]}{quote_name(name)} AS {quote_name(name)}"
        for name in [*order_by, *tie_break, *payload_cols]
    )
    aggregated_df = df.groupBy(*map(quote_name, keys)).agg(
        expr(f"max(struct({struct_fields})) AS _kept"), expr("count(*) AS _rows")
    )
    output_cols = [
        (
            quote_name(name)
            if name in keys
            else f"{unary_ops[name]}_kept.{quote_name(name)} AS {quote_name(name)}"
        )
        for name in df.columns
    ]
    return aggregated_df.selectExpr(
        *output_cols, *([f"_rows AS {quote_name(count_as)}"] if count_as else [])
    )


def drop_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    position: Sequence[str] = (ROW_POS,),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``position``. Nulls compare as equal.

    Without ``keys``, rows are compared on all columns except ``position``.
    """
    if keys is None:
        keys = [name for name in df.columns if name not in position]
    return latest_per_key(df, keys, order_by=(), tie_break=position, count_as=count_as)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_as: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in the column ``rank_as``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(f"{quote_name(rank_as)} <= {n}")
