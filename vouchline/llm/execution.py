"""Helpers that bound a corpus job's resource use: materialized intermediate tables and size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from vouchline.llm.text_arrays import Texts
from vouchline.session import temporary_settings
from vouchline.sources.filesystem import (
    exists,
    is_output_complete,
    literal_path,
    resolve,
)
from vouchline.workspace import scratch_folder

# Vectorized code uses dozens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 2**18

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LIBRARY_ARCHIVE = "vouchline-library.zip"
_GROUP_COLUMN = "_group"

type Store = Callable[[DataFrame], DataFrame]
type Kernel = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "corpus")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(literal_path(folder))


def load_or_materialize(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table a previous run completed under ``folder``, or materialize the result of ``compute`` there.

    Each attempt writes to its own subfolder, so partial output from an interrupted run is neither read nor deleted.
    """
    for attempt in count(1):
        path = f"{folder}/attempt-{attempt}"
        if is_output_complete(spark, path):
            return spark.read.parquet(literal_path(path))
        if not exists(spark, path):
            return materialize(compute(), path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes tables in a temporary folder, which is deleted when the block exits."""
    folder = scratch_folder(spark, "interim")
    table_ids = count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        filesystem, hadoop_path = resolve(spark, folder)
        filesystem.delete(hadoop_path, True)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(filesystem.makeQualified(hadoop_path).toString())


def slice_bounds(payload: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges that each hold at most ``SLICE_BYTES``, excluding their last row."""
    sizes = pc.binary_length(payload).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    return list(
        pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(payload)]
        )
    )


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
):
    """Create an Arrow UDF that applies ``func`` to a string or binary column in size-limited slices."""
    prepare_workers(spark)

    def apply(payload: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(payload[start:end]) for start, end in slice_bounds(payload)]
        )

    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame, payload_column: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``df`` in Arrow slices limited by the byte size of ``payload_column``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            out
            for batch in _iter_slices(batches, payload_column)
            for out in kernel(batch)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Iterable[str], payload_column: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``map_slices``, but keep rows with equal ``keys`` adjacent in one slice. The caller must bound group size.

    Unlike ``applyInArrow``, a single kernel call processes many small groups.
    """
    prepare_workers(df.sparkSession)
    grouped_df = (
        df.withColumn(_GROUP_COLUMN, xxhash64(*keys))
        .repartition(_GROUP_COLUMN)
        .sortWithinPartitions(_GROUP_COLUMN, *keys)
    )
    return grouped_df.mapInArrow(
        lambda batches: (
            out
            for batch in _align_slices_to_groups(_iter_slices(batches, payload_column))
            for out in kernel(batch)
        ),
        schema,
    )


def group_bounds(batch: pa.RecordBatch, keys: Iterable[str]) -> list[tuple[int, int]]:
    """Return the row range of each group in a ``map_groups`` slice."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return list(pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]))


def pack_records(keys: np.ndarray, records: np.ndarray) -> list[pa.Array]:
    """Return the distinct ``keys`` and each key's ``records`` packed into one binary value, to shuffle as one row."""
    order = np.argsort(keys)
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    packed = Texts(
        np.frombuffer(records[order].tobytes(), np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return [pa.array(distinct_keys, pa.int64()), packed.to_arrow().cast(pa.binary())]


def unpack_records(packed: pa.Array, record_dtype: np.dtype) -> np.ndarray:
    """Unpack binary values produced by ``pack_records`` into a single array of records."""
    return np.frombuffer(Texts.of(packed).data, record_dtype)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in slice_bounds(batch[payload_column])
    )


def _align_slices_to_groups(
    slices: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_group = [], None
    for batch in slices:
        group_ids = batch[_GROUP_COLUMN].to_numpy()
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start or (buffered and buffered_group != group_ids[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_group = group_ids[-1]
    if buffered:
        yield pa.concat_batches(buffered)
