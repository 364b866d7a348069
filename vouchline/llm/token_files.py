"""Read and write a tokenized corpus as ORC files.

``<path>/documents`` contains one file per *shard* (a range of document ids), sorted by id. ORC stores the token ids
with integer run-length encoding, in stripes that tasks read independently. Row indexes and a Bloom filter on
``doc_id`` let lookups skip files, stripes and row groups. ``<path>/shards`` is written last and stores the global
token offset of each shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from vouchline.llm.documents import text_bytes
from vouchline.llm.execution import prepare_workers
from vouchline.llm.tokenization import encode_texts, unpack_ids, broadcast_tokenizer
from vouchline.sources.filesystem import literal_path

# Limits the shard table to about 25 MB, since its running total is computed in a single task and it is broadcast.
MAX_SHARDS = 2**20
STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``path`` in ``doc_id`` order.

    A null or empty text yields only ``end_id``. Null ids sort first, rows with the same id are ordered by text hash,
    and duplicate rows are all written. Other columns are dropped. Empty input produces files with no rows.
    ``shards`` defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shards = min(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
    )
    # Using the input partition id as the last key lets even duplicates of a single row be split across shards.
    sort_keys = ("doc_id", "text_key", "origin")
    encoded_df = (
        docs.select(
            col("doc_id").cast("long"),
            text_bytes().alias("bytes"),
            spark_partition_id().alias("origin"),
        )
        .withColumn("text_key", xxhash64("bytes"))
        .repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_file), end_id),
            _DOCUMENTS_SCHEMA,
        )
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df.write.options(**options).orc(f"{path}/documents")

    shard_sizes_df = (
        _read(spark, path, "documents", _DOCUMENTS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` of each document.

    Filters on ``doc_id`` are pushed down to the ORC reader, which prunes using its indexes and Bloom filters.
    """
    shards_df = broadcast(_read(spark, path, "shards", _SHARDS_SCHEMA))
    documents_df = _read(spark, path, "documents", _DOCUMENTS_SCHEMA).join(
        shards_df, "shard"
    )
    return documents_df.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read(spark: SparkSession, path: str, table_name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{literal_path(path)}/{table_name}")


def _encode_shard(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        token_ids = unpack_ids(encode_texts(definition, end_id, batch["bytes"]))
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids,
            }
        )
        tokens_written += offsets[-1]
