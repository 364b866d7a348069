"""Parquet tables that jobs either overwrite in full or append to in numbered batches.

Each batch is one folder and is committed once Spark writes its success marker. A job that fails midway therefore
exposes no partial data to readers, and rewrites the batch on restart.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from vouchline.functions.columns import quote_name, quote_names
from vouchline.operators.joins import null_safe_join
from vouchline.operators.key_filter import KeyFilter, split_by_keys
from vouchline.operators.reduction import latest_per_key
from vouchline.sources.filesystem import (
    check_safe_to_overwrite,
    is_output_complete,
    list_sizes,
    literal_path,
    get_total_bytes,
)
from vouchline.workspace import scratch_folder

# Below this size, shuffling a table is cheaper than running the two jobs needed to prefilter it.
MIN_NARROWED_BYTES = 32 * 2**20

_BATCH_COLUMN = "batch"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# History tables are sorted by this hash bucket of the key. Its cardinality is low enough for an IN filter.
_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 2**16

type Narrowing = Callable[[DataFrame], DataFrame]


def _identity(stored: DataFrame) -> DataFrame:
    return stored


def replace_table(df: DataFrame, path: str | None, label: str = "table") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. Uses a new scratch folder if ``path`` is None."""
    spark = df.sparkSession
    path = path or scratch_folder(spark, label)
    check_safe_to_overwrite(spark, path)
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(literal_path(path))


class BatchTable:
    """An append-only table with idempotent batch writes. Expects a single writer and increasing batch IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        folders = (
            name
            for name in list_sizes(spark, path)
            if name.startswith(f"{_BATCH_COLUMN}=")
        )
        self.batches = [
            int(name.partition("=")[2])
            for name in folders
            if is_output_complete(spark, f"{path}/{name}")
        ]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if batch_id in self.batches:
            return
        if self.batches and batch_id < self.batches[-1]:
            raise ValueError(
                f"Batch {batch_id} comes after batch {self.batches[-1]} was stored in {self.path}"
            )
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{_BATCH_COLUMN}={batch_id}", mode="overwrite"
        )
        self._schema = df.schema
        self.batches.append(batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        return self._scan(batch_ids).drop(_BATCH_COLUMN)

    def narrowing(self, batch_df: DataFrame, key: str) -> Narrowing:
        """Return a prefilter to apply to this table before joining it with ``batch_df`` on ``key``.

        Once the table is large, the filter drops rows with non-matching keys at scan time, so that a small batch
        does not shuffle the entire table.
        """
        if get_total_bytes(self.spark, self.path) < MIN_NARROWED_BYTES:
            return _identity
        return partial(KeyFilter(batch_df, key), key=key)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(f"{self.path}/{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids)
        )


class HistoryTable(BatchTable):
    """An append-only table optimized for looking up the full history of each batch's keys.

    Files are sorted by a hash bucket of the key, so Parquet can skip data containing none of a batch's buckets.
    Compaction is tiered: every ``fan_in`` batches are merged into one sorted run, every ``fan_in`` runs into a longer
    one, and so on. Rewrites per row and folders opened per lookup are both logarithmic in the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, fan_in: int = 8):
        super().__init__(spark, path)
        self.key = key
        self._fan_in = fan_in

    def append(self, batch_id: int, df: DataFrame) -> None:
        bucket = pmod(xxhash64(quote_name(self.key)), lit(_NUM_BUCKETS)).cast("int")
        super().append(
            batch_id,
            df.withColumn(_BUCKET_COLUMN, bucket).sortWithinPartitions(_BUCKET_COLUMN),
        )
        length = 1
        while len(self.batches) % (length * self._fan_in) == 0:
            length *= self._fan_in
        start = len(self.batches) - length
        if len(folders := self._folders(start, length)) > 1:
            merged = (
                self._read(folders)
                .withColumn("_spread", xxhash64("*"))
                .orderBy(_BUCKET_COLUMN, "_spread")
            )
            merged.drop("_spread").write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                self._run(start, length), mode="overwrite"
            )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return super().read_batches(batch_ids).drop(_BUCKET_COLUMN)

    def rows_for(self, batch_id: int) -> DataFrame:
        """Return all stored rows for the keys in a batch, including the batch's own. May also include other keys."""
        length = 1
        while length < len(self.batches):
            length *= self._fan_in
        history_df = self._read(self._folders(0, length))
        batch_df = self._scan([batch_id])
        prefilter = self.narrowing(batch_df, self.key)
        if prefilter is not _identity:
            buckets = [
                str(row[0])
                for row in batch_df.select(_BUCKET_COLUMN).distinct().collect()
            ]
            history_df = history_df.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(buckets)})" if buckets else "false"
            )
        return prefilter(history_df.drop(_BUCKET_COLUMN))

    def _run(self, start: int, length: int) -> str:
        return f"{self.path}/runs/{start}-{start + length - 1}"

    def _folders(self, start: int, length: int) -> list[str]:
        """Return the fewest committed folders that cover ``length`` batches from index ``start``."""
        if length == 1:
            return [f"{self.path}/{_BATCH_COLUMN}={self.batches[start]}"]
        if is_output_complete(self.spark, self._run(start, length)):
            return [self._run(start, length)]
        child_starts = range(
            start, min(start + length, len(self.batches)), length // self._fan_in
        )
        return [
            folder
            for child_start in child_starts
            for folder in self._folders(child_start, length // self._fan_in)
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)


class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch replaces all earlier rows with the same keys.

    A batch writes only its own rows, so write cost scales with the change rather than the table size. A full
    snapshot is written every ``snapshot_every`` batches, and reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path)
        self.keys = tuple(keys)
        self._snapshot_every = snapshot_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots")

    def append(self, batch_id: int, df: DataFrame) -> None:
        super().append(batch_id, df)
        if len(self._since_snapshot()) >= self._snapshot_every:
            self._snapshots.append(self.batches[-1], self.read())

    def newer(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the rows to upsert: the latest row per key in ``df``, if it is newer than the stored row.

        Ordering follows ``latest_per_key``. The stored row wins ties, so redelivered rows are dropped.
        """
        latest = latest_per_key(df, self.keys, order_by)
        if not self.batches:
            return latest
        rank = f"struct({quote_names(order_by)})"
        # Superseded rows rank below their replacements, so there is no need to filter them out first.
        existing = self._versions().transform(self.narrowing(df, self.keys[0]))
        existing = existing.selectExpr(
            *map(quote_name, self.keys), f"{rank} AS _stored_rank"
        )
        return null_safe_join(
            latest, existing, self.keys, "left_anti", expr(f"_stored_rank >= {rank}")
        )

    def read(self, prefilter: Narrowing = _identity) -> DataFrame:
        """Return the current rows, excluding any superseded by a later batch.

        ``prefilter`` is applied to every scan before any shuffle. It must keep either all versions of a key or none.
        """
        versions = prefilter(self._versions())
        delta_batch_ids = (
            self._since_snapshot() if self._snapshots.batches else self.batches[1:]
        )
        if not delta_batch_ids:
            return versions.drop(_BATCH_COLUMN)
        changes = prefilter(self._scan(delta_batch_ids))
        latest_batch_per_key = changes.groupBy(*self.keys).agg(
            F.max(_BATCH_COLUMN).alias("_newest")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            return null_safe_join(
                df,
                latest_batch_per_key,
                self.keys,
                "left_anti",
                expr(f"{_BATCH_COLUMN} < _newest"),
            )

        if (
            prefilter is not _identity
            or get_total_bytes(self.spark, self.path) < MIN_NARROWED_BYTES
        ):
            return drop_superseded(versions).drop(_BATCH_COLUMN)
        # Rows whose key appears in no later batch are already current, so they bypass the shuffle.
        candidates, unchanged = split_by_keys(versions, changes, self.keys)
        return unchanged.unionByName(drop_superseded(candidates)).drop(_BATCH_COLUMN)

    def _since_snapshot(self) -> list[int]:
        snapshot_ids = self._snapshots.batches
        return [
            batch_id
            for batch_id in self.batches
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]

    def _versions(self) -> DataFrame:
        """Return the latest snapshot and all rows written since, with their batch IDs."""
        if not self._snapshots.batches:
            return self._scan(self.batches)
        snapshot = self._snapshots._scan(self._snapshots.batches[-1:])
        delta_batch_ids = self._since_snapshot()
        return (
            snapshot.unionByName(self._scan(delta_batch_ids))
            if delta_batch_ids
            else snapshot
        )
