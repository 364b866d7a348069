"""Assign gap-free sequential ids across a table without a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, get, lit

from vouchline.functions.columns import quote_name, quote_names
from vouchline.operators.distribution import (
    SLICE_ID,
    Distribution,
    repartition_by_slice,
    measure_distribution,
    with_slice_id,
)
from vouchline.workspace import materialize_counted


def add_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    start: int = 1,
    weight: str | None = None,
    distribution: Distribution | None = None,
    outline: DataFrame | None = None,
    in_slices: bool = False,
) -> DataFrame:
    """Prepend a sequential id column ``name``, counting from ``start`` in the order of ``order_by``, which must be unique.

    Rows are range-partitioned into slices, the slices are counted, and each task numbers one slice from its offset.
    The result is globally sorted, so it can be written in order without another sort.

    With ``weight``, each row reserves that many ids and is assigned the first. ``distribution`` supplies slice
    boundaries on a prefix of ``order_by``; without it, ``df`` is materialized and sampled. ``outline`` is a
    cheaper plan with the same rows as ``df``, such as ``df`` before its one-to-one joins, to count instead.
    Set ``in_slices`` to skip the shuffle if ``repartition_by_slice`` has already partitioned ``df`` by ``distribution``.
    """
    if distribution is None:
        df, row_count = materialize_counted(df)
        distribution = measure_distribution(df, order_by=order_by, rows=row_count)
    weight_sql = quote_name(weight) if weight else "1"

    sizing_df = with_slice_id(df if outline is None else outline, distribution)
    slice_sizes = dict(
        sizing_df.groupBy(SLICE_ID).agg(expr(f"sum({weight_sql})")).collect()
    )
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(distribution.slices)),
            initial=start,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), SLICE_ID)

    window = f"(PARTITION BY {SLICE_ID} ORDER BY {quote_names(order_by)} ROWS UNBOUNDED PRECEDING)"
    surrogate_key = offset + expr(f"sum({weight_sql}) OVER {window} - {weight_sql}")
    partitioned_df = df if in_slices else repartition_by_slice(df, distribution)
    return partitioned_df.select(surrogate_key.alias(name), "*").drop(SLICE_ID)
