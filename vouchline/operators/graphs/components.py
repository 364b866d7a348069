"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. Two iterations
with the same seed collapse a hub and all its spokes. Reseeding after that removes a constant fraction of the nodes
regardless of graph topology, including long chains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vouchline.operators.distribution import measure_distribution
from vouchline.operators.joins import skew_aware_join, lookup_join
from vouchline.workspace import (
    materialize_counted,
    materialize_and_count,
    rematerialize_and_count,
)

ENDPOINT_COLUMNS = ("tail", "head")
_SORTED_ENDPOINTS_SQL = "least(tail, head), greatest(tail, head)"


def build_shared_value_edges(
    node_values: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes sharing the same value. Nodes and values must not be null.

    Each node is linked only to the smallest node with that value, so n nodes yield n - 1 edges rather than all pairs.
    """
    node_values, row_count = materialize_counted(
        node_values.select(node_col, *value_cols).distinct()
    )
    hubs = (
        node_values.groupBy(*value_cols)
        .agg(F.min(node_col).alias("head"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    joined = skew_aware_join(node_values, hubs, tuple(value_cols), node_col, row_count)
    return joined.selectExpr(f"{node_col} AS tail", "head").filter("tail <> head")


def join_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, edge_count: int | None = None
) -> DataFrame:
    """Join ``column`` of ``nodes`` to both endpoints of distinct ``edges``, as ``tail_<column>`` and ``head_<column>``."""
    hot_keys = measure_distribution(edges, ENDPOINT_COLUMNS, rows=edge_count).hot
    for endpoint in ENDPOINT_COLUMNS:
        attributes = nodes.selectExpr(
            f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = lookup_join(
            edges, attributes, endpoint, hot=hot_keys[endpoint], row_id=ENDPOINT_COLUMNS
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of ``edges`` (``tail``, ``head``) with a representative of its ``component``."""
    # One table holds both the remaining edges and the labels, so each iteration needs one sample and one write. In a
    # label row, ``head`` is an input node and ``tail`` is its current representative.
    initial_sql = f"stack(3, {_SORTED_ENDPOINTS_SQL}, true, tail, tail, false, head, head, false) AS (tail, head, is_edge)"
    initial_state = edges.filter("tail <> head").selectExpr(initial_sql).distinct()
    state, row_count, edge_count = materialize_and_count(
        initial_state, "true", "is_edge"
    )
    iteration = 0
    while edge_count:
        leaders = _find_min_neighbours(state.filter("is_edge"), seed=iteration // 2)
        contracted = (
            join_endpoint_attribute(state, leaders, "leader", row_count)
            .filter("NOT is_edge OR tail_leader <> head_leader")
            .selectExpr(
                "if(is_edge, least(tail_leader, head_leader), coalesce(tail_leader, tail)) AS tail",
                "if(is_edge, greatest(tail_leader, head_leader), head) AS head",
                "is_edge",
            )
        )
        state, row_count, edge_count = rematerialize_and_count(
            state, contracted.distinct(), "true", "is_edge"
        )
        iteration += 1
    return state.selectExpr("head AS node", "tail AS component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)"
        for endpoint in ENDPOINT_COLUMNS
    )
    candidates = edges.selectExpr(
        "explode(array(tail, head)) AS node", f"least({ranks_sql}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).node AS leader"))
