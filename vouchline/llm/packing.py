"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g tokens of remaining capacity. Pieces are placed longest first, each in
the sequence that minimizes the sum of all N(g) squared. This keeps a range of gap sizes available, so later pieces can
find exact fits.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from vouchline.llm.documents import text_bytes
from vouchline.llm.execution import prepare_workers, sliced_udf, materialize
from vouchline.llm.tokenization import ID_BYTES, encode_texts, broadcast_tokenizer

SEQUENCE_LENGTH = 4096
# Pools are packed independently. Each wastes about one sequence, or a few hundredths of a percent at this size.
PIECES_PER_POOL = 20_000
# Caps the number of shuffle blocks. With more pools than this, each task packs several pools sequentially.
MAX_TASKS = 2**15


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split any longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and the packed ``ids``. A null
    or empty text yields one piece containing only the end id. Duplicate rows and null ids are processed like any other
    row. Other columns are dropped.
    """
    spark = docs.sparkSession
    encode_udf = sliced_udf(
        spark,
        partial(encode_texts, broadcast_tokenizer(spark, tokenizer_file), end_id),
        "binary",
    )
    piece_bytes = capacity * ID_BYTES
    split_expr = f"transform(sequence(1, length(packed), {piece_bytes}), first -> substring(packed, first, {piece_bytes}))"
    return (
        docs.select("doc_id", encode_udf(text_bytes()).alias("packed"))
        .selectExpr("doc_id", f"posexplode({split_expr}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``. Pieces are placed contiguously.

    Only lengths are sent to the packing tasks. They are hash-partitioned into pools by row id, so long documents and
    duplicate rows cannot cause skew. Ties go to the fullest sequence. Rows whose length is null, below 1 or above
    ``capacity`` get nulls.
    """
    prepare_workers(pieces.sparkSession)
    indexed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    num_pools = max(1, -(-indexed.count() // pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
        bin_ids, offsets = pack_sum_of_squares(pool["length"].to_pylist(), capacity)
        return pa.table(
            {
                "number": pool["number"],
                "sequence_id": pool["number"].take(bin_ids),
                "offset": offsets,
            }
        )

    assignments = (
        indexed.select(
            "number",
            "row.length",
            pmod(xxhash64("number"), lit(num_pools)).cast("int").alias("pool"),
        )
        .filter(col("length").between(1, capacity))
        .repartitionById(min(num_pools, MAX_TASKS), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "number long, sequence_id long, offset long")
    )
    assigned_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed.join(assignments, "number", "left")
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``length``, packed ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order and return each item's bin id and offset within that bin.

    A bin's id is the index of its first item. A new bin is opened only when no existing bin has room.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # Placing the item decrements N(gap) and, unless the bin is now full, increments N(gap - length).
            cost_deltas = (
                1
                - 2 * gap_counts[gaps]
                + np.where(gaps > length, 2 * gap_counts[gaps - length] + 1, 0)
            )
            gap = int(gaps[cost_deltas.argmin()])
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, item_index
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets
