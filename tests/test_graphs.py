"""Test the graph operators against brute-force reference implementations."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from crewload.operators import graphs
from crewload.operators.page_rank import page_rank
from crewload.plans import staffing
from tests.helpers import run_named_query, tuples


def exact_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def test_long_chains_and_stars_are_each_one_component(spark):
    nodes = [str(number) for number in Random(1).sample(range(10_000), 900)]
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    labels = graphs.connected_components(
        spark.createDataFrame(edges, "node string, other string")
    )
    components = {}
    for node, component in labels.collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_project_pull_rank_matches_exact_page_rank(spark, sample_dir):
    moves = [
        tuple(row.values())[:3] for row in run_named_query(sample_dir, "project_moves")
    ]
    ranks = staffing.project_pull_rank(spark, sample_dir).collect()
    scores = {row.project: row.score for row in ranks}
    assert scores == pytest.approx(exact_page_rank(moves), abs=1e-9)
    for row in ranks:
        assert row.moves_in == sum(
            count for _, dst, count in moves if dst == row.project
        )
        assert row.moves_out == sum(
            count for src, _, count in moves if src == row.project
        )


@pytest.mark.parametrize("edges_per_task", [2, 1000])
def test_page_rank_handles_dangling_nodes_cycles_and_hubs(spark, edges_per_task):
    edges = [
        ("hub", dst, weight) for weight, dst in enumerate(["", "a", "b", "end"], 1)
    ]
    edges += [("a", "b", 1), ("b", "a", 7), ("", "hub", 2), ("x", "x", 1)]
    edges_df = spark.createDataFrame(edges, "node string, other string, weight long")
    scores = dict(page_rank(edges_df, edges_per_task=edges_per_task).collect())
    assert (
        sum(abs(scores[node] - score) for node, score in exact_page_rank(edges).items())
        < 1e-9
    )


def test_jaccard_self_join_matches_brute_force(spark):
    rng = Random(1)
    sets = {
        f"s{n:03}": {0, *rng.sample(range(14), rng.randint(1, 12))} for n in range(120)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    rows = [(name, member) for name, members in sets.items() for member in members]
    actual = graphs.jaccard_self_join(
        spark.createDataFrame(rows, "name string, member int"), 3
    )
    assert expected and tuples(actual, "name_a", "name_b", "shared") == expected
