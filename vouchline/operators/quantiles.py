"""Exact medians for a few very large groups, computed by selection instead of a full sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

from vouchline.operators.distribution import (
    SLICE_ID,
    measure_distribution,
    with_slice_id,
)

# Use enough slices that those containing a median hold only a small fraction of the rows.
_MIN_SLICES = 128


def exact_medians(
    df: DataFrame, key: str, value_col: str, row_count: int | None = None
) -> DataFrame:
    """Return the ``median`` per ``key``: the value at rank ceil(n / 2) of its n non-null values in ascending order.

    Row counts per slice identify the slice that contains each median, and only that slice is searched.
    ``df`` is read several times; pass ``row_count`` if it is known. One row per key is broadcast, so the key
    must have low cardinality, such as a column number.
    """
    values = df.select(key, value_col).filter(isnotnull(value_col))
    sliced_df = with_slice_id(
        values,
        measure_distribution(
            values, order_by=[key, value_col], rows=row_count, min_slices=_MIN_SLICES
        ),
    )

    slice_sizes = sliced_df.groupBy(key, SLICE_ID).agg(expr("count(*) AS rows"))
    slice_sizes = slice_sizes.selectExpr(
        "*", f"(sum(rows) OVER (PARTITION BY {key}) + 1) DIV 2 AS wanted"
    )
    median_slices = _find_target_rank_buckets(slice_sizes, key, SLICE_ID).selectExpr(
        key, SLICE_ID, "wanted - earlier AS wanted"
    )

    candidates = sliced_df.join(broadcast(median_slices), [key, SLICE_ID])
    value_counts = candidates.groupBy(key, "wanted", value_col).agg(
        expr("count(*) AS rows")
    )
    return _find_target_rank_buckets(value_counts, key, value_col).selectExpr(
        key, f"{value_col} AS median"
    )


def _find_target_rank_buckets(
    bucket_counts: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the bucket containing rank ``wanted`` for each key, with the sum of preceding ``rows`` as ``earlier``."""
    preceding_rows_sql = (
        f"sum(rows) OVER (PARTITION BY {key} ORDER BY {order_by}) - rows AS earlier"
    )
    return bucket_counts.selectExpr("*", preceding_rows_sql).filter(
        "earlier < wanted AND wanted <= earlier + rows"
    )
