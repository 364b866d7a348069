"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
DISTINCT_PRECISION = 14
MERGE_GROUPS = 64


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, DISTINCT_PRECISION)


def distinct_estimate(sketches: Column | str) -> Column:
    """Aggregate ``distinct_sketch`` results into the estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def sketch_merge_key() -> Column:
    """Return a grouping key for merging the sketches of many scan tasks in parallel before the final merge."""
    return expr(f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
