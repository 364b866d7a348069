"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import count, pairwise

import pytest

from tests.comparison import assert_same_rows
from tests.sample_data import create_df
from vouchline.operators.graphs.circles import strongly_connected_components
from vouchline.operators.graphs.components import (
    connected_components,
    build_shared_value_edges,
)
from vouchline.operators.graphs.forest import compute_hierarchy
from vouchline.operators.graphs.smoothing import smooth_scores

EDGES_SCHEMA = "tail bigint, head bigint"


def cycle_edges(start: int, size: int) -> list[tuple[int, int]]:
    return list(pairwise([*range(start, start + size), start]))


def expected_strong_components(edges) -> set[frozenset]:
    reachable = defaultdict(set)
    for src, dst in edges:
        reachable[src].add(dst)
    for intermediate in list(reachable):
        for targets in reachable.values():
            if intermediate in targets:
                targets |= reachable[intermediate]
    components = (
        frozenset(
            other for other in reachable[node] if node in reachable.get(other, ())
        )
        for node in reachable
    )
    return {component for component in components if len(component) > 1}


def components_from_labels(labels_df) -> set[frozenset]:
    rows = labels_df.collect()
    assert len({node for node, _ in rows}) == len(rows)
    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return {frozenset(nodes) for nodes in nodes_by_component.values() if len(nodes) > 1}


def test_connected_components(spark):
    rng = random.Random(2)
    chain = list(pairwise(range(120)))
    star = [(200, leaf) for leaf in range(201, 240)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)
    ]
    edges = [*chain, *star, *random_edges, (1, 0), (500, 500)]
    labels_df = connected_components(create_df(spark, edges, EDGES_SCHEMA))
    assert components_from_labels(labels_df) == expected_strong_components(
        edges + [edge[::-1] for edge in edges]
    )


def test_strongly_connected_components(spark):
    overlapping_cycles = [*cycle_edges(100, 3), *cycle_edges(102, 4)]
    one_way_bridge = list(pairwise([5, 200, 201, 100]))
    dead_end = list(pairwise([7, 300, 301, 302]))
    rng = random.Random(4)
    random_edges = [
        (rng.randrange(500, 540), rng.randrange(500, 540)) for _ in range(80)
    ]
    edges = [
        *cycle_edges(0, 40),
        (3, 20),
        (3, 20),
        *overlapping_cycles,
        *one_way_bridge,
        *dead_end,
        *cycle_edges(400, 2),
        (9, 9),
    ]
    edges += random_edges
    labels_df = strongly_connected_components(create_df(spark, edges, EDGES_SCHEMA))
    assert components_from_labels(labels_df) == expected_strong_components(edges)


def test_long_chain_and_hub_converge_in_few_iterations_and_leave_one_scratch_table(
    spark, monkeypatch, tmp_path
):
    write_counter = count()
    monkeypatch.setattr(
        "vouchline.workspace.scratch_folder",
        lambda *_: f"{tmp_path}/{next(write_counter)}",
    )
    edges = [*pairwise(range(2000)), *((5000, leaf) for leaf in range(5001, 9000))]
    labels_df = connected_components(create_df(spark, edges, EDGES_SCHEMA))
    assert components_from_labels(labels_df) == {
        frozenset(range(2000)),
        frozenset(range(5000, 9000)),
    }
    assert next(write_counter) < 20 and len(list(tmp_path.iterdir())) == 1


def test_finds_long_cycle_next_to_hub_with_bidirectional_edges(spark):
    hub_edges = [(5000, leaf) for leaf in range(5001, 6000)]
    edges = [
        *cycle_edges(0, 150),
        *hub_edges,
        *(edge[::-1] for edge in hub_edges[:499]),
        (7, 5000),
    ]
    labels_df = strongly_connected_components(create_df(spark, edges, EDGES_SCHEMA))
    assert components_from_labels(labels_df) == {
        frozenset(range(150)),
        frozenset(range(5000, 5500)),
    }


def test_shared_value_edges_form_a_star_instead_of_all_pairs(spark):
    member_phones_df = spark.range(2000).selectExpr(
        "id AS member", "if(id < 1500, 0, id) AS phone"
    )
    edges_df = build_shared_value_edges(member_phones_df, "member", ["phone"])
    assert_same_rows(edges_df.collect(), [(member, 0) for member in range(1, 1500)])


@pytest.mark.parametrize("deepest", [16, 17, 18])
def test_compute_hierarchy(spark, deepest):
    rng = random.Random(3)
    chain = {0: None} | {node: node - 1 for node in range(1, deepest + 1)}
    tree = {100: None, 999: None} | {
        node: rng.randrange(100, node) for node in range(101, 160)
    }
    cycle_with_descendants = dict(cycle_edges(200, 5)) | {210: 200, 211: 210}
    parents = chain | tree | cycle_with_descendants

    def find_path_to_root(node: int) -> list[int] | None:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path if len(path) <= len(parents) else None

    paths = {node: find_path_to_root(node) for node in parents}
    expected = [
        (
            (
                node,
                parents[node],
                path[-1],
                len(path) - 1,
                sum(node in other[1:] for other in paths.values() if other),
            )
            if path
            else (node, parents[node], None, None, None)
        )
        for node, path in paths.items()
    ]
    assert_same_rows(
        compute_hierarchy(
            create_df(spark, parents.items(), "node bigint, parent bigint")
        ).collect(),
        expected,
    )


def test_smooth_scores_with_hub_node(spark):
    initial_scores = {node: (node % 5) / 4 for node in range(1200)}
    edges = [(0, node) for node in range(1, 1000)] + [
        (1, 2),
        (2, 1),
        (1000, 1001),
        (1002, 1002),
    ]
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    scores = initial_scores
    for _ in range(6):
        neighbour_means = {
            node: sum(map(scores.get, adjacent)) / len(adjacent)
            for node, adjacent in neighbours.items()
        }
        scores = initial_scores | {
            node: 0.25 * initial_scores[node] + 0.75 * mean
            for node, mean in neighbour_means.items()
        }

    smoothed_df = smooth_scores(
        create_df(spark, initial_scores.items(), "node bigint, own double"),
        create_df(spark, edges, EDGES_SCHEMA),
        6,
        0.25,
    )
    assert_same_rows(
        smoothed_df.collect(),
        [
            (node, initial_scores[node], len(neighbours[node]), scores[node])
            for node in initial_scores
        ],
    )
