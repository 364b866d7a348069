"""Compute roots, depths and subtree sizes from parent pointers using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchline.operators.joins import skew_aware_join
from vouchline.workspace import materialize_counted, rematerialize_and_count


def compute_hierarchy(nodes: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``descendants`` to ``nodes``, which has one row per ``node``.

    Roots have a null ``parent``. The added columns are null for nodes whose parent chain leads into a cycle. The
    transitive closure is never materialized.
    """
    nodes, node_count = materialize_counted(nodes.select("node", "parent"))
    # Most nodes are leaves, so exclude them from the iterations and derive their root and depth from their parent.
    child_counts = nodes.groupBy(expr("parent AS node")).agg(
        expr("count(*) AS descendants")
    )
    internal_nodes = nodes.join(child_counts, "node", "left").filter(
        "descendants > 0 OR parent IS NULL"
    )
    internal_nodes = _run_pointer_jumping(internal_nodes.fillna(0, ["descendants"]))
    parent_lookup = internal_nodes.selectExpr(
        "node AS parent", "root", "depth + 1 AS depth"
    )
    leaves = (
        skew_aware_join(
            nodes.filter("parent IS NOT NULL"),
            parent_lookup,
            "parent",
            "node",
            node_count,
        )
        .join(internal_nodes.select("node"), "node", "left_anti")
        .selectExpr("*", "if(root IS NULL, NULL, 0L) AS descendants")
    )
    return internal_nodes.unionByName(leaves)


def _run_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Resolve the root, depth and descendant count of ``nodes``, whose ``descendants`` start as their child counts.

    Loop invariant: ``ancestor`` is ``stride`` levels up, or the root if that is closer, and ``descendants``
    counts the children of all nodes fewer than ``stride`` levels down.
    """
    initial_cols = (
        "coalesce(parent, node) AS ancestor",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS rooted",
    )
    state, node_count = materialize_counted(nodes.selectExpr("*", *initial_cols))
    stride, frontier_count = 1, node_count
    while frontier_count:
        ancestor_lookup = state.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, rooted) AS above"
        )
        # On a cycle the sums keep doubling, so they are allowed to overflow to null.
        descendant_counts = (
            state.filter(f"depth = {stride}")
            .groupBy(expr("ancestor AS node"))
            .agg(expr("try_sum(descendants) AS further_down"))
        )
        next_state = (
            skew_aware_join(state, ancestor_lookup, "ancestor", "node", node_count)
            .join(descendant_counts, "node", "left")
            .selectExpr(
                "node",
                "parent",
                "try_add(descendants, coalesce(further_down, 0)) AS descendants",
                "above.ancestor AS ancestor",
                "depth + above.depth AS depth",
                "above.rooted AS rooted",
            )
        )
        stride *= 2
        # If no rooted node is at the maximum depth covered so far, there are no deeper ones.
        state, frontier_count = rematerialize_and_count(
            state, next_state, f"rooted AND depth = {stride - 1}"
        )
    return state.selectExpr(
        "node",
        "parent",
        "if(rooted, ancestor, NULL) AS root",
        "if(rooted, depth, NULL) AS depth",
        "if(rooted, descendants, NULL) AS descendants",
    )
