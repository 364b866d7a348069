"""Near-duplicate document clustering using DartMinHash LSH banding and exact verification.

Two texts *match* if the weighted Jaccard similarity of their word shingles is at least the threshold. Clusters are the
connected components of the match graph. Candidate pairs are never materialized or capped:

1. Identical texts are deduplicated into one *node*. Nodes with an identical signature band share a bucket.
2. Oversized buckets are usually caused by boilerplate. Their nodes are re-bucketed by their rarest shingles, using
   enough to guarantee that matching nodes share one (``prefix_filter``). Texts with only boilerplate in common share
   none.
3. Each bucket has a leader, and all buckets with the same leader form a *group*. A task receives the texts of a group,
   computes exact similarities, and returns one edge per node.
4. Large groups are split into blocks that each include the leader. Only nodes with no path to the leader within their
   own block are compared against the other blocks.
5. Connected components over the edges produce the clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from vouchline.llm.dart_minhash import (
    compute_band_keys,
    build_weighted_shingles,
    compute_signatures,
)
from vouchline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    deduplicate_by_key,
    text_bytes,
)
from vouchline.llm.execution import (
    Store,
    group_bounds,
    interim_tables,
    map_groups,
    sliced_udf,
    materialize,
)
from vouchline.llm.prefix_filter import select_prefix_shingles
from vouchline.llm.text_arrays import Texts, lengths_to_offsets, lengths_to_row_indices
from vouchline.operators.graphs.components import connected_components
from vouchline.operators.joins import skew_aware_join

_TILE_KEYS = ("leader", "block", "party")
_MAX_BLOCK_NODES = 256
# Floating-point tolerance, so that a similarity equal to the threshold is not rounded below it.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    With the default bands, the false negative rate is 1 in 20 million at a similarity of exactly 0.8, and lower above
    it. ``crowded_bucket`` and ``block_shingles`` only limit the work per task; neither affects recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 4
    crowded_bucket: int = 64
    block_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row of ``docs``.

    Each cluster keeps exactly one row: the one with the lowest id, which becomes the ``class_id``. Null ids sort last,
    and ties are broken by text hash. Repeated rows count as duplicates of each other, as do all texts without words,
    including null and empty ones. The threshold is inclusive. Other columns are dropped.
    """
    return _assign_clusters(docs, similarity).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as kept, unchanged."""
    return deduplicate_by_key(docs, _assign_clusters(docs, similarity).where("kept"))


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    signature_udf = sliced_udf(
        spark,
        partial(_compute_band_signatures, similarity),
        "struct<size long, bands array<long>>",
    )
    content_hash = unhex(md5(text_bytes())).alias("content")
    row_id = monotonically_increasing_id().alias("number")
    with interim_tables(spark) as checkpoint:
        signatures = checkpoint(
            docs.select(
                row_id,
                "doc_id",
                *key_columns(),
                content_hash,
                signature_udf(text_bytes()).alias("signed"),
            )
        )
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"),
            "doc_id",
            "text_key",
            "number",
            "id_key",
        )
        nodes = checkpoint(
            signatures.groupBy("content")
            .agg(
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
                first("signed").alias("signed"),
            )
            .selectExpr(
                "first.number AS node", "content", "first", "copies", "signed.*"
            )
        )
        candidates, members = _find_candidate_groups(
            docs, nodes, similarity, checkpoint
        )
        components = connected_components(
            _find_similarity_edges(candidates, members, similarity, checkpoint)
        )
        labelled = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled = checkpoint(
            labelled.select("node", "content", "first", "copies", "component")
        )

        clusters = labelled.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        by_content = skew_aware_join(labelled, clusters, "component", "node").select(
            "content", "keeper", "class_size"
        )
        cluster_exprs = (
            "keeper.doc_id AS class_id",
            "class_size",
            "number = keeper.number AS kept",
        )
        return materialize(
            skew_aware_join(signatures, by_content, "content", "number").selectExpr(
                "doc_id", *cluster_exprs, *KEY_COLUMNS
            )
        )


def _find_candidate_groups(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, checkpoint: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate nodes (those sharing a band) with their ``bytes``, and the members of each group.

    Groups are keyed by ``leader``. A member's ``load`` is the fraction of a block that it fills.
    """
    band_buckets = checkpoint(
        _filter_shared_buckets(nodes.selectExpr("node", "explode(bands) AS bucket"))
    )
    is_oversized = col("sharers") > similarity.crowded_bucket
    candidate_nodes = (
        band_buckets.groupBy("node")
        .agg(F.max(is_oversized).alias("crowded"))
        .join(nodes, "node")
    )
    texts = docs.select(*key_columns(), text_bytes().alias("bytes")).dropDuplicates(
        list(KEY_COLUMNS)
    )
    candidate_nodes = candidate_nodes.select(
        "node", "size", "crowded", *(f"first.{key}" for key in KEY_COLUMNS)
    )
    candidates = checkpoint(
        texts.join(candidate_nodes, list(KEY_COLUMNS)).drop(*KEY_COLUMNS)
    )

    prefix_buckets = select_prefix_shingles(
        candidates.where("crowded"),
        similarity.shingle_words,
        similarity.threshold - _EPSILON,
        similarity.block_shingles,
    )
    buckets = checkpoint(
        band_buckets.where(~is_oversized)
        .selectExpr("node", "bucket", "0D AS rank")
        .unionByName(prefix_buckets)
    )
    leaders = buckets.groupBy("bucket").agg(
        expr("if(count(*) > 1, min(struct(rank, node)).node, NULL) AS leader")
    )
    members = (
        skew_aware_join(buckets, leaders, "bucket", "node")
        .where("leader IS NOT NULL")
        .select("leader", "node")
    )
    load_expr = f"least(greatest(size / {similarity.block_shingles}, 1 / {_MAX_BLOCK_NODES}), 1) AS load"
    return candidates, checkpoint(
        members.join(candidates.selectExpr("node", load_expr), "node").distinct()
    )


def _find_similarity_edges(
    candidates: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Store,
) -> DataFrame:
    """Return edges with the same connected components as the match graph of each group."""

    def find_components(seats: DataFrame) -> DataFrame:
        with_text = seats.join(candidates.select("node", "bytes"), "node")
        schema = "leader long, blocks long, node long, load double, root long"
        return checkpoint(
            map_groups(
                with_text,
                _TILE_KEYS,
                "bytes",
                partial(_find_tile_components, similarity),
                schema,
            )
        )

    block_ids_expr = "if(node = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    with_block_count = _with_block_count(members, members, "blocks")
    first_pass = find_components(
        with_block_count.selectExpr(
            "*", f"explode({block_ids_expr}) AS block", "0 AS party"
        )
    )
    non_leaders = first_pass.where("blocks > 1 AND node <> leader")
    unmatched = non_leaders.where("root <> leader")
    if unmatched.isEmpty():
        return first_pass.selectExpr("node AS tail", "root AS head")

    # Split each group's unmatched nodes into block-sized batches (``party``) and compare every batch with every block.
    with_batch_count = _with_block_count(non_leaders, unmatched, "parties").where(
        "parties IS NOT NULL"
    )
    block_side = with_batch_count.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0L, parties - 1)) AS party",
    )
    probe_side = with_batch_count.where("root <> leader").selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(1, node), parties) AS party",
    )
    return first_pass.union(
        find_components(block_side.unionByName(probe_side))
    ).selectExpr("node AS tail", "root AS head")


def _filter_shared_buckets(node_buckets: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one node, and add the bucket size as ``sharers``."""
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("sharers"))
        .where("sharers > 1")
    )
    return skew_aware_join(node_buckets, bucket_sizes, "bucket", "node").where(
        "sharers IS NOT NULL"
    )


def _with_block_count(
    members: DataFrame, node_loads: DataFrame, output_col: str
) -> DataFrame:
    """Add to ``members`` the number of blocks needed to hold their group's nodes in ``node_loads``."""
    return skew_aware_join(
        members,
        node_loads.groupBy("leader").agg(ceil(F.sum("load")).alias(output_col)),
        "leader",
        "node",
    )


def _compute_band_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles = build_weighted_shingles(Texts.of(texts), similarity.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingles, similarity.bands * similarity.band_length),
        similarity.bands,
    )
    bands = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1, dtype=np.int32) * similarity.bands, keys.ravel()
    )
    sizes = np.bincount(shingles.sets, shingles.weights).astype(np.int64)
    return pa.StructArray.from_arrays([sizes, bands], ["size", "bands"])


def _find_tile_components(
    similarity: SimilarityConfig, seats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Label each node with the ``root`` of its connected component within its tile, preferring the leader as root."""
    shingles = build_weighted_shingles(
        Texts.of(seats["bytes"]), similarity.shingle_words
    ).cells()
    sizes = shingles.sizes()
    nodes = seats["node"].to_numpy()
    leaders = seats["leader"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    roots = np.empty_like(nodes)
    for start, end in group_bounds(seats, _TILE_KEYS):
        leader_first = np.argsort(nodes[start:end] != leaders[start], kind="stable")
        bitsets = _build_shared_bitsets(
            shingles.elements[offsets[start] : offsets[end]], sizes[start:end]
        )
        roots[start:end] = nodes[
            start
            + _find_component_roots(
                bitsets, sizes[start:end], leader_first, similarity.threshold
            )
        ]
    yield seats.select(["leader", "blocks", "node", "load"]).append_column(
        "root", pa.array(roots)
    )


def _build_shared_bitsets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per set, covering only the elements that appear in more than one set."""
    codes = pd.factorize(elements)[0]
    is_shared = np.bincount(codes) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = (
        lengths_to_row_indices(sizes)[is_shared[codes]] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).view(np.uint64),
    )
    return bitsets


def _find_component_roots(
    bitsets: np.ndarray, sizes: np.ndarray, unvisited: np.ndarray, threshold: float
) -> np.ndarray:
    """Find each set's component root by traversing the match graph, comparing only against unvisited sets."""
    roots = np.arange(len(sizes))
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            current = frontier.pop()
            nonzero_words = np.flatnonzero(bitsets[current])
            overlap = np.bitwise_count(
                bitsets[unvisited[:, None], nonzero_words]
                & bitsets[current, nonzero_words]
            ).sum(1, np.int64)
            is_match = overlap >= (threshold - _EPSILON) * (
                sizes[current] + sizes[unvisited] - overlap
            )
            roots[unvisited[is_match]] = root
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return roots
