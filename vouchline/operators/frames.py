"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_COALESCE_MAX_PARTITIONS = 2**24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no table to combine")
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, with the fields given in ``schema_ddl``.

    Unlike ``createDataFrame``, this embeds the rows in the plan as a literal and needs no Python worker.
    """
    rows_literal = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rows_literal))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Break whole-stage codegen without moving any rows. Downstream operators do not inherit the partitioning.

    The JVM never JIT-compiles a method over 8,000 bytes. A long chain of projections and broadcast joins
    exceeds that limit and then runs several times slower than it would if split in two.
    """
    # Coalescing to more partitions than exist moves no data, but cannot be fused into a codegen stage.
    return df.coalesce(_COALESCE_MAX_PARTITIONS)
