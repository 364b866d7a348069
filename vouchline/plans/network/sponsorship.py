"""Referral graph analysis: sponsor hierarchies, cycle detection and risk propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.operators.graphs.circles import strongly_connected_components
from vouchline.operators.graphs.components import join_endpoint_attribute
from vouchline.operators.graphs.forest import compute_hierarchy
from vouchline.operators.graphs.smoothing import smooth_scores
from vouchline.operators.joins import skew_aware_join
from vouchline.plans.current import CLAIM_ORDER, get_current_referrals
from vouchline.plans.report.validation import VERDICT_COLUMN, verdicts
from vouchline.schema import REFERRALS
from vouchline.sources.exports import Exports, Source
from vouchline.workspace import materialize_counted


def _load_non_self_referrals(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    referrals = get_current_referrals(
        Exports(spark, source, REFERRALS), "referrer_id", "referee_id", *columns
    )
    return referrals.filter("referrer_id <> referee_id")


def referral_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's sponsor, root, depth and descendant count in the referral hierarchy.

    A person's sponsor is their earliest referrer. A sponsor chain that contains a cycle has no root.
    """
    sponsors = (
        _load_non_self_referrals(spark, source, "referral_at")
        .selectExpr(
            f"stack(2, referee_id, {CLAIM_ORDER}, referrer_id, NULL) AS (node, claim)",
            "referrer_id",
        )
        .groupBy("node")
        .agg(expr("min_by(referrer_id, claim) AS parent"))
    )
    return compute_hierarchy(sponsors).selectExpr(
        "node AS person_id",
        "parent AS sponsor_id",
        "root AS root_id",
        "int(depth) AS depth",
        "descendants AS downline",
    )


def referral_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find members of referral cycles of any length, grouped by strongly connected component."""
    referrals = _load_non_self_referrals(spark, source).selectExpr(
        "referrer_id AS tail", "referee_id AS head"
    )
    edges, edge_count = materialize_counted(referrals.groupBy("tail", "head").count())
    members, member_count = materialize_counted(strongly_connected_components(edges))

    component_stats = (
        join_endpoint_attribute(edges, members, "component", edge_count)
        .filter("tail_component = head_component")
        .groupBy(expr("tail_component AS component"))
        # Every node in a cycle has an outgoing edge within its component, so the tails cover all members.
        .agg(
            expr("min(tail) AS circle_id"),
            expr("count(DISTINCT tail) AS circle_size"),
            expr("sum(count) AS inner_referrals"),
        )
    )
    cycle_members = skew_aware_join(
        members, component_stats, "component", "node", member_count
    ).filter("circle_id IS NOT NULL")
    return cycle_members.selectExpr(
        "node AS person_id", "circle_id", "circle_size", "inner_referrals"
    )


def referrer_risk_propagation(
    spark: SparkSession, source: Source, steps: int = 10
) -> DataFrame:
    """Propagate risk scores between referrers along referral edges, in both directions.

    ``own_risk`` is a referrer's fraction of invalid rows; ``risk`` weights it equally with their neighbours' risk.
    """
    pair_stats, pair_count = materialize_counted(
        verdicts(spark, source)
        .groupBy(expr("referrer_id AS tail"), expr("referee_id AS head"))
        .agg(
            expr("count(*) AS rows"), expr(f"count_if(NOT {VERDICT_COLUMN}) AS invalid")
        )
        .filter("tail IS NOT NULL")
    )
    referrers = pair_stats.groupBy(expr("tail AS node")).agg(
        expr("sum(invalid) / sum(rows) AS own")
    )
    referrer_flags = referrers.selectExpr("node AS head", "true AS refers")
    edges = skew_aware_join(
        pair_stats, referrer_flags, "head", "tail", pair_count
    ).filter("refers")
    return smooth_scores(referrers, edges, steps, own_weight=0.5).selectExpr(
        "node AS referrer_id", "neighbours", "own AS own_risk", "score AS risk"
    )
