"""Weighted PageRank by power iteration, with one shuffle per step.

Dangling nodes (no outgoing edges) distribute their score uniformly. That only rescales the solution
of ``score = 1 + damping * inflow``, so the steps need no global sum and scores are normalised once
at the end. Steps run in short cycles. Each cycle is materialized to truncate lineage, and the next
starts from the linear combination of its iterates with the smallest residual. This *reduced rank
extrapolation* removes the slowly decaying error in closed subgraphs, which otherwise accounts for
most of the steps.
"""

from itertools import combinations_with_replacement
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.operators.skew import salted_join
from crewload.session import cached, materialize, clone_session

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 200

# All steps have the same plan shape and a known size, so these optimizations only add overhead.
_PLANNER_OVERRIDES = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# A vertex is a node, or one of the relays that split the edges of a node with high out-degree.
_VERTEX_KEY = ["node", "relay"]


def _build_transitions(
    edges: DataFrame, damping: float, edges_per_task: int
) -> DataFrame:
    """Compute the score ``share`` of each transition, adding a null-share self-loop per vertex.

    A node with too many outgoing edges for one task passes its full score to relay vertices, and
    its edges are partitioned across them.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, weight, other, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out"),
        F.expr(f"count(weight) DIV {edges_per_task} AS relays"),
    )
    edge_transitions = salted_join(edges, nodes, ["node"]).selectExpr(
        "node",
        "pmod(xxhash64(other), relays + 1) AS relay",
        "other",
        "0L AS other_relay",
        f"{damping}D * weight / out AS share",
    )
    vertices = nodes.selectExpr("node", "explode(sequence(0L, relays)) AS relay")
    relay_transitions = vertices.filter("relay > 0").selectExpr(
        "node", "0L", "node", "relay", "1D"
    )
    return edge_transitions.union(relay_transitions).union(
        vertices.selectExpr(*_VERTEX_KEY, *_VERTEX_KEY, "NULL")
    )


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one cycle from ``score0``, adding a column per step: ``score1``, ``score2``, ..."""
    target_keys = F.expr("other AS node"), F.expr("other_relay AS relay")
    previous_scores = []
    for step in range(_STEPS_PER_CYCLE):
        previous_scores.append(
            F.expr(f"max(IF(share IS NULL, score{step}, NULL)) AS score{step}")
        )
        next_score_expr = f"sum(coalesce(share * score{step}, IF(relay = 0, 1D, 0D))) AS score{step + 1}"
        contributions = transitions.join(scores.hint("shuffle_hash"), _VERTEX_KEY)
        scores = contributions.groupBy(*target_keys).agg(
            *previous_scores, F.expr(next_score_expr)
        )
    return scores


def _measure_convergence(cycle_scores: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the total node score, the last residual's L1 norm and the residuals' Gram matrix."""
    residuals = [f"(score{step + 1} - score{step})" for step in range(_STEPS_PER_CYCLE)]
    inner_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(residuals, 2)
    )
    total_score, residual_norm, upper_triangle = cycle_scores.selectExpr(
        f"sum(IF(relay = 0, score{_STEPS_PER_CYCLE}, 0))",
        f"sum(abs({residuals[-1]}))",
        f"array({inner_products})",
    ).first()
    gram_matrix = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    gram_matrix[np.triu_indices(_STEPS_PER_CYCLE)] = upper_triangle
    return total_score, residual_norm, gram_matrix + np.triu(gram_matrix, 1).T


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residual."""
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(_STEPS_PER_CYCLE)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(_STEPS_PER_CYCLE))
    return (weights / weights.sum()).tolist()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_task: int = 100_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed ``(node, other, weight)`` edges.

    Scores sum to 1, and their total absolute error is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    spark = edges.sparkSession
    num_partitions = ceil(edges.count() / edges_per_task)
    if not num_partitions:
        return edges.selectExpr("node", "0D AS score")
    iteration_session = clone_session(
        spark,
        _PLANNER_OVERRIDES | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )
    stored_transitions = materialize(
        _build_transitions(edges, damping, edges_per_task), "flows", iteration_session
    )
    with cached(stored_transitions.repartition(*_VERTEX_KEY)) as transitions:
        scores = transitions.selectExpr(*_VERTEX_KEY, "1D AS score0").distinct()
        for _ in range(_MAX_CYCLES):
            cycle_scores = materialize(
                _run_power_iterations(transitions, scores), "scores"
            )
            total_score, residual_norm, gram_matrix = _measure_convergence(cycle_scores)
            # Later residuals shrink by the damping factor at least every second step, and
            # normalising can double the error.
            if 4 * residual_norm / (1 - damping) <= tolerance * total_score:
                score = (F.col(f"score{_STEPS_PER_CYCLE}") / total_score).alias("score")
                return materialize(
                    cycle_scores.filter("relay = 0").select("node", score),
                    "scores",
                    spark,
                )
            terms = enumerate(_solve_extrapolation_weights(gram_matrix), 1)
            extrapolated_expr = " + ".join(
                f"{weight!r}D * score{step}" for step, weight in terms
            )
            scores = cycle_scores.selectExpr(
                *_VERTEX_KEY, f"{extrapolated_expr} AS score0"
            )
    raise ArithmeticError(f"the scores did not settle to within {tolerance}")
