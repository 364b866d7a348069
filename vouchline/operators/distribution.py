"""Hot key detection and range boundaries for splitting a table into evenly sized slices (range partitions).

Both are estimated from one small sample. They only affect which task processes a row, never the result, so the
distribution of a table can be reused for tables derived from it.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType, StructType

from vouchline.functions.columns import quote_names

SLICE_ID = "_slice"

MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 4_000_000
MAX_SLICES = 2**15
SAMPLE_ROWS_PER_SLICE = 32
MIN_SAMPLE_ROWS = 1_000
# A key is hot when it would fill half a slice. Its salt buckets (parts) are much smaller than that, so the load
# stays balanced when they are hash-partitioned across tasks.
PARTS_PER_SLICE = 16
MIN_PART_ROWS = 250
# Spark's ``xxhash64`` returns its seed unchanged for null input.
_HASH_OF_NULL = 42

# A single column or a composite key.
type Key = str | tuple[str, ...]


def get_key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash(key: Key) -> str:
    return f"xxhash64({quote_names(get_key_columns(key))})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed key values that would overload a task, with the number of salt buckets each needs.

    Null counts as a value. There are at most ``PARTS_PER_SLICE * MAX_SLICES`` buckets in total.
    """

    parts_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def without_null(self) -> "HotKeys":
        """Return a copy without the null key, for a key that was sampled with nulls but is joined without them."""
        return HotKeys(
            {
                key_hash: count
                for key_hash, count in self.parts_by_hash.items()
                if key_hash != _HASH_OF_NULL
            }
        )

    def parts(self, key: Key) -> str:
        """Return SQL for the number of salt buckets of each row's key, which is 1 unless the key is hot."""
        if not self:
            return "1"
        hash_sql = _key_hash(key)
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.parts_by_hash)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.parts_by_hash.items()
        )
        return f"if({hash_sql} IN ({hot_hashes}), coalesce(map({map_entries})[{hash_sql}], 1), 1)"


@dataclass(frozen=True)
class Distribution:
    """Result of ``measure_distribution``.

    ``cuts`` holds the slice boundaries in ascending order, as JSON values of the ``order_by`` columns.
    """

    rows: int
    hot: Mapping[Key, HotKeys]
    order_by: Sequence[str]
    cuts: Sequence[object]

    @property
    def slices(self) -> int:
        return len(self.cuts) + 1


def _choose_slice_count(df: DataFrame, rows: int, min_slices: int) -> int:
    """Return a power of two that fills the session's shuffle partitions while keeping slices reasonably sized."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        min_slices,
        min(shuffle_partitions, rows // MIN_SLICE_ROWS),
        rows // MAX_SLICE_ROWS,
    )
    return min(1 << (target_slices - 1).bit_length(), MAX_SLICES)


def measure_distribution(
    df: DataFrame,
    keys: Sequence[Key] = (),
    order_by: Sequence[str] = (),
    rows: int | None = None,
    min_slices: int = 2,
) -> Distribution:
    """Estimate the hot values of each of ``keys`` and the slice boundaries of ``order_by``.

    Pass the row count as ``rows``, if known, to avoid counting ``df``.
    """
    rows = df.count() if rows is None else rows
    num_slices = _choose_slice_count(df, rows, min_slices)
    sample_size = max(MIN_SAMPLE_ROWS, SAMPLE_ROWS_PER_SLICE * num_slices)

    sample_df = df.sample(min(1.0, sample_size / max(rows, 1)), seed=1)
    columns = [f"{_key_hash(key)} AS key_{index}" for index, key in enumerate(keys)]
    if order_by:
        sample_df = sample_df.orderBy(*order_by).limit(2 * sample_size)
        columns.append(f"to_json(struct({quote_names(order_by)})) AS place")
    sample = sample_df.selectExpr(*columns).collect()

    hot_keys = {
        key: _estimate_hot_keys([row[index] for row in sample], rows, num_slices)
        for index, key in enumerate(keys)
    }
    boundary_indices = range(1, num_slices) if order_by and sample else ()
    boundaries = [
        json.loads(sample[len(sample) * index // num_slices].place)
        for index in boundary_indices
    ]
    return Distribution(rows, hot_keys, order_by, boundaries)


def find_hot_keys(df: DataFrame, key: Key, rows: int | None = None) -> HotKeys:
    """Return the hot values of a single key, as estimated by ``measure_distribution``."""
    return measure_distribution(df, [key], rows=rows).hot[key]


def _estimate_hot_keys(
    sampled_hashes: Sequence[int], rows: int, num_slices: int
) -> HotKeys:
    bucket_size = max(MIN_PART_ROWS, rows / num_slices / PARTS_PER_SLICE)
    hot_threshold = max(2 * bucket_size, rows / num_slices / 2)
    sizes = (
        (key_hash, rows * count / len(sampled_hashes))
        for key_hash, count in Counter(sampled_hashes).most_common()
    )
    return HotKeys(
        {
            key_hash: int(size / bucket_size)
            for key_hash, size in sizes
            if size >= hot_threshold
        }
    )


def with_slice_id(
    df: DataFrame, distribution: Distribution, sort_key: Column | None = None
) -> DataFrame:
    """Add ``SLICE_ID``, non-decreasing in the sort order. ``sort_key`` overrides the struct of ``order_by`` columns.

    The id is a deterministic function of the row, so it is stable across passes and task retries. The partition
    ids of a range shuffle are not, because it resamples on every run.
    """
    boundaries = distribution.cuts
    if sort_key is None:
        sort_key = expr(f"struct({quote_names(distribution.order_by)})")
    boundaries_type = ArrayType(
        StructType([df.schema[name] for name in distribution.order_by])
    )
    df = df.withColumn(SLICE_ID, lit(0))
    # Binary search: each projection halves the candidate range and appends one bit to the slice id.
    stride = distribution.slices
    while stride > 1:
        midpoints = from_json(
            lit(json.dumps(boundaries[stride // 2 - 1 :: stride])), boundaries_type
        )
        upper_half = when(sort_key >= get(midpoints, SLICE_ID), 1).otherwise(0)
        df = df.withColumn(SLICE_ID, expr(f"{SLICE_ID} * 2") + upper_half)
        stride //= 2
    return df


def repartition_by_slice(df: DataFrame, distribution: Distribution) -> DataFrame:
    """Add ``SLICE_ID`` and repartition so that each row's partition id equals its slice id."""
    return with_slice_id(df, distribution).repartitionById(
        distribution.slices, SLICE_ID
    )
