"""Score propagation over an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchline.operators.distribution import find_hot_keys
from vouchline.operators.joins import lookup_join
from vouchline.workspace import materialize, materialize_counted

_STEPS_PER_CHECKPOINT = 5


def smooth_scores(
    nodes: DataFrame, edges: DataFrame, num_steps: int, own_weight: float
) -> DataFrame:
    """Add ``neighbours`` and ``score`` to ``nodes`` (``node``, ``own``), connected by ``edges`` (``tail``, ``head``).

    Scores are initialized to ``own``. Each step synchronously updates them to a weighted mean of ``own`` and the
    average neighbour score. Edge direction, duplicate edges and self-loops are ignored.
    """
    symmetric_edges = edges.filter("tail <> head").selectExpr(
        "stack(2, tail, head, head, tail) AS (node, receiver)"
    )
    adjacency, edge_count = materialize_counted(symmetric_edges.distinct())
    hot_keys = find_hot_keys(adjacency, "node", edge_count)
    degrees = adjacency.groupBy("node").agg(expr("count(*) AS neighbours"))
    nodes = materialize(nodes.join(degrees, "node", "left").fillna(0, ["neighbours"]))

    # Union each node's own row with its incoming messages before aggregating, to avoid a second join per step.
    connected_nodes = nodes.filter("neighbours > 0")
    scores = connected_nodes.selectExpr("*", "own AS score")
    for step in range(num_steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        messages = lookup_join(
            adjacency,
            scores.select("node", "score"),
            "node",
            hot=hot_keys,
            row_id="receiver",
        )
        scores = (
            connected_nodes.unionByName(
                messages.selectExpr("receiver AS node", "score"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                expr("max(own) AS own"),
                expr("max(neighbours) AS neighbours"),
                expr(
                    f"{own_weight}D * max(own) + {1 - own_weight}D * avg(score) AS score"
                ),
            )
        )
    return scores.unionByName(
        nodes.filter("neighbours = 0").selectExpr("*", "own AS score")
    )
