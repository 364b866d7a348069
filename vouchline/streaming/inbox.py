"""The landing zone for incoming files, and helpers for running streaming queries over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vouchline.operators.cleaning import apply_types
from vouchline.schema import EXPORT_SCHEMAS, ROW_POS
from vouchline.session import temporary_settings
from vouchline.sources.tables import UpsertTable

# State is never evicted, so use RocksDB to keep it on disk rather than on the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_FAILURE_CHECK_SECONDS = 1


@dataclass(frozen=True)
class Inbox:
    """A folder with one subfolder per export, into which Parquet files of raw rows with ``row_pos`` are moved."""

    folder: str
    # Maximum number of files per table in one micro-batch. If None, all available files are read.
    files_per_batch: int | None = None
    # Trigger interval, such as "1 minute". If None, the job processes the available files and stops.
    poll_interval: str | None = None
    # Number of state store partitions, fixed on a job's first run. Defaults to the session's shuffle partitions.
    partitions: int | None = None

    def raw(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(get_raw_schema(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table}")

    def typed(self, spark: SparkSession, table: str) -> DataFrame:
        return apply_types(self.raw(spark, table), EXPORT_SCHEMAS[table])

    def run(
        self, spark: SparkSession, target: str, **writers: DataStreamWriter
    ) -> None:
        """Run ``writers`` concurrently, each checkpointed under its own name, until all finish or one fails."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        settings = {
            name: value
            for name, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        queries = []
        try:
            # Each query copies the session config on start, so the overrides only need to last until then.
            with temporary_settings(spark, settings):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{target}/checkpoints/{name}"
                        )
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()


def get_raw_schema(table: str) -> str:
    return ", ".join(
        [f"{ROW_POS} bigint", *(f"{name} string" for name in EXPORT_SCHEMAS[table])]
    )


def create_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet file sink writer. The sink's metadata log provides exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)


def create_upsert_writer(
    aggregated_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    """Create a writer that upserts the updated groups of a streaming aggregation into ``table`` after each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches:
            # Already committed before a restart. The batch must still execute, or the aggregation state would miss it.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_id, batch_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def create_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer. Batches can be replayed on restart, so ``process_batch`` must be idempotent."""
    return stream_df.writeStream.foreachBatch(process_batch)
