"""Prefix filtering: select a small subset of each text's shingles such that similar texts always share one.

If a text has similarity t with another, at most a fraction 1 - t of its shingles are missing from the other. A prefix
one shingle longer than that, taken in a global order, must therefore include a shared shingle. Ordering by ascending
document frequency excludes boilerplate.

Document frequencies are exact, but are computed without shuffling a row per shingle. Texts are hash-partitioned into
bundles of bounded size. Each bundle sends its partial counts, packed by hash range, to the task that aggregates that
range, and receives the totals greater than one. A shingle that occurs in every text is thus shuffled once per bundle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from vouchline.llm.dart_minhash import build_weighted_shingles
from vouchline.llm.execution import (
    group_bounds,
    map_groups,
    pack_records,
    unpack_records,
)
from vouchline.llm.text_arrays import Texts, concat_ranges

_COUNT_DTYPE = np.dtype([("shingle", "u8"), ("texts", "i8"), ("bundle", "i4")])
_PACKED_RECORDS_SCHEMA = "address long, bytes binary"


def select_prefix_shingles(
    nodes: DataFrame, shingle_words: int, threshold: float, shingles_per_bundle: int
) -> DataFrame:
    """Return, as ``bucket``, the prefix shingles of each ``node`` that also occur in another node.

    ``nodes`` must have ``size`` and ``bytes`` columns. ``rank`` is lowest for the nodes with the most common shingles,
    which are the most representative.
    """
    num_bundles = 1 + (nodes.agg(F.sum("size")).first()[0] or 0) // shingles_per_bundle
    texts = nodes.select(
        pmod(xxhash64("node"), lit(num_bundles)).alias("address"), "bytes", "node"
    )
    partial_counts = _map_by_address(
        texts,
        partial(_count_shingles, shingle_words, num_bundles),
        _PACKED_RECORDS_SCHEMA,
    )
    texts_and_totals = texts.unionByName(
        _map_by_address(partial_counts, _merge_shingle_counts, _PACKED_RECORDS_SCHEMA),
        allowMissingColumns=True,
    )
    return _map_by_address(
        texts_and_totals,
        partial(_select_prefixes, shingle_words, threshold),
        "node long, bucket long, rank double",
    )


def _map_by_address(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_per_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[start:end]) for start, end in group_bounds(batch, ["address"])
        )

    return map_groups(df, ["address"], "bytes", apply_per_group, schema)


def _count_shingles(
    shingle_words: int, hash_ranges: int, bundle: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, doc_freqs = np.unique(
        build_weighted_shingles(Texts.of(bundle["bytes"]), shingle_words)
        .cells()
        .elements,
        return_counts=True,
    )
    records = np.rec.fromarrays(
        [shingles, doc_freqs, np.full(len(doc_freqs), bundle["address"][0].as_py())],
        dtype=_COUNT_DTYPE,
    )
    return pa.record_batch(
        pack_records(shingles.view(np.int64) % hash_ranges, records),
        ["address", "bytes"],
    )


def _merge_shingle_counts(received: pa.RecordBatch) -> pa.RecordBatch:
    records = unpack_records(received["bytes"], _COUNT_DTYPE).copy()
    codes = pd.factorize(records["shingle"])[0]
    records["texts"] = np.bincount(codes, records["texts"])[codes]
    shared = records[records["texts"] > 1]
    return pa.record_batch(pack_records(shared["bundle"], shared), ["address", "bytes"])


def _select_prefixes(
    shingle_words: int, threshold: float, bundle: pa.RecordBatch
) -> pa.RecordBatch:
    totals = unpack_records(
        bundle["bytes"].filter(bundle["node"].is_null()), _COUNT_DTYPE
    )
    nodes = bundle.drop_null()
    shingles = build_weighted_shingles(Texts.of(nodes["bytes"]), shingle_words).cells()
    sizes = shingles.sizes()
    doc_freqs = np.append(totals["texts"], 1)[
        pd.Index(totals["shingle"]).get_indexer(shingles.elements)
    ]

    rarest_first = np.lexsort((shingles.elements, doc_freqs, shingles.sets))
    prefixes = rarest_first[
        concat_ranges(0, sizes) <= (sizes - np.ceil(sizes * threshold))[shingles.sets]
    ]
    shared_prefixes = prefixes[doc_freqs[prefixes] > 1]
    node_indices = shingles.sets[shared_prefixes]
    ranks = -np.bincount(shingles.sets, doc_freqs) / sizes
    return pa.record_batch(
        {
            "node": nodes["node"].take(node_indices),
            "bucket": shingles.elements[shared_prefixes].view(np.int64),
            "rank": ranks[node_indices],
        }
    )
