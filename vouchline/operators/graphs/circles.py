"""Strongly connected components (SCCs): maximal sets of mutually reachable nodes in a directed graph.

A referral graph is nearly a forest, so two cheap steps shrink it by a constant fraction per iteration. Trimming
drops nodes with no incoming or no outgoing edges. Path contraction shortens chains by bypassing nodes with
exactly one incoming and one outgoing edge, merging the two edges into one.

When those steps stall, each node finds the lowest-ranked node that reaches it and the lowest-ranked node it reaches.
If the two are the same, that node becomes its component label. Edges between nodes with different pairs cannot be on
a cycle, so removing them splits the remaining graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchline.operators.distribution import find_hot_keys
from vouchline.operators.frames import union_all
from vouchline.operators.graphs.components import (
    ENDPOINT_COLUMNS,
    join_endpoint_attribute,
)
from vouchline.operators.joins import skew_aware_join, lookup_join
from vouchline.workspace import materialize_and_count, rematerialize_and_count

# Trimming and contraction have stalled when more than this fraction of the edges remains.
_STALL_RATIO = 0.8


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle of ``edges`` (``tail``, ``head``) with a representative of its ``component``.

    Nodes that are not on a cycle are either omitted or returned as singleton components.
    """
    edges, edge_count = materialize_and_count(
        edges.select(*ENDPOINT_COLUMNS).filter("tail <> head").distinct()
    )
    label_dfs = [edges.selectExpr("tail AS node", "head AS component").limit(0)]
    contractions = []
    seeds = count()
    while edge_count:
        seed, previous_count = next(seeds), edge_count
        transit_nodes, bypass_count = materialize_and_count(
            _find_transit_nodes(edges, seed), counting="bypassed"
        )
        bypass_edges = transit_nodes.filter("bypassed").select(
            "node", *ENDPOINT_COLUMNS
        )
        if bypass_count:
            contractions.append((bypass_edges, bypass_count))
        retained_edges = join_endpoint_attribute(
            edges, transit_nodes, "bypassed", edge_count
        ).filter("NOT tail_bypassed AND NOT head_bypassed")
        contracted = (
            retained_edges.select(*ENDPOINT_COLUMNS)
            .union(bypass_edges.select(*ENDPOINT_COLUMNS))
            .filter("tail <> head")
        )
        edges, edge_count = rematerialize_and_count(edges, contracted.distinct())
        if edge_count > _STALL_RATIO * previous_count:
            reachability = _find_min_reachable_nodes(edges, edge_count, seed)
            label_dfs.append(
                reachability.filter("reach.up = reach.down").selectExpr(
                    "node", "reach.up AS component"
                )
            )
            internal_edges = join_endpoint_attribute(
                edges, reachability, "reach", edge_count
            ).filter("tail_reach = head_reach")
            edges, edge_count = rematerialize_and_count(
                edges,
                internal_edges.filter("tail_reach.up <> tail_reach.down").select(
                    *ENDPOINT_COLUMNS
                ),
            )

    labels = union_all(label_dfs)
    for bypass_edges, bypass_count in reversed(contractions):
        # A bypassed node is on a cycle if and only if its bypass edge is a self-loop or has both endpoints in one SCC.
        cycle_labels = (
            join_endpoint_attribute(bypass_edges, labels, "component", bypass_count)
            .filter("tail_component = head_component OR tail = head")
            .selectExpr(
                "explode(array(node, tail)) AS node",
                "coalesce(tail_component, tail) AS component",
            )
        )
        labels, _ = materialize_and_count(labels.union(cycle_labels).distinct())
    return labels


def _find_transit_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return the nodes that have both incoming and outgoing edges.

    Of those with exactly one incoming edge (from ``tail``) and one outgoing edge (to ``head``), about a third are
    flagged as ``bypassed``. Each has a lower hash than both its neighbours, so no two of them are adjacent.
    """
    is_local_min = f"xxhash64({seed}, node) < least(xxhash64({seed}, tail), xxhash64({seed}, head))"
    return (
        edges.selectExpr(
            "stack(2, head, tail, NULL, tail, NULL, head) AS (node, came_from, leads_to)"
        )
        .groupBy("node")
        .agg(
            expr("count(*) AS arrows"),
            expr("min(came_from) AS tail"),
            expr("min(leads_to) AS head"),
        )
        .filter("tail IS NOT NULL AND head IS NOT NULL")
        .selectExpr(
            "node", *ENDPOINT_COLUMNS, f"arrows = 2 AND {is_local_min} AS bypassed"
        )
    )


def _find_min_reachable_nodes(
    edges: DataFrame, edge_count: int, seed: int
) -> DataFrame:
    """Find each node's lowest-ranked upstream (``reach.up``) and downstream (``reach.down``) node, itself included."""
    key = ("upstream", "node")
    adjacency = edges.selectExpr(
        "stack(2, true, tail, head, false, head, tail) AS (upstream, node, receiver)"
    )
    hot_keys = find_hot_keys(adjacency, key, 2 * edge_count)
    # Rank nodes by hash, with the node id as a tie-breaker.
    rank_sql = f"struct(xxhash64({seed}, node) AS rank, node) AS lowest"
    nodes = edges.selectExpr("explode(array(tail, head)) AS node").distinct()
    state, state_count = materialize_and_count(
        nodes.selectExpr("explode(array(true, false)) AS upstream", "node", rank_sql)
    )

    changed_count = state_count
    while changed_count:
        current = state.select(*key, "lowest")
        # Pointer jumping: looking up the current minimum's own minimum covers long paths in few iterations.
        shortcuts = current.selectExpr(
            "upstream", "lowest.node AS node", "node AS receiver"
        )
        messages = lookup_join(
            adjacency, current, key, hot=hot_keys, row_id="receiver"
        ).unionByName(skew_aware_join(shortcuts, current, key, "receiver", state_count))
        candidates = messages.selectExpr(
            "upstream", "receiver AS node", "lowest", "false AS held"
        ).unionByName(current.selectExpr("*", "true AS held"))
        next_state = candidates.groupBy(*key).agg(
            expr("min(lowest) AS lowest"),
            expr("min(lowest) < min(lowest) FILTER (WHERE held) AS changed"),
        )
        state, changed_count = rematerialize_and_count(state, next_state, "changed")

    up_sql = "max(lowest.node) FILTER (WHERE upstream)"
    down_sql = "max(lowest.node) FILTER (WHERE NOT upstream)"
    return state.groupBy("node").agg(
        expr(f"struct({up_sql} AS up, {down_sql} AS down) AS reach")
    )
