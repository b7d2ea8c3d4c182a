"""Connected components and set similarity, implemented with joins and aggregations.

Each iteration is materialized to truncate lineage, so losing an executor recomputes at most one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.operators.skew import BlockedWindow, find_hot_keys, salted_join
from crewload.session import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's leader: the node within two hops with the lowest hash in this iteration."""
    symmetric_edges = _symmetrize_edges(edges)
    priority_template = "struct(xxhash64({0}, {1}) AS draw, {0} AS node)"
    one_hop_leaders = symmetric_edges.groupBy("node").agg(
        F.expr(
            f"least({priority_template.format('node', iteration)}, min({priority_template.format('other', iteration)})) AS best"
        )
    )
    return (
        salted_join(symmetric_edges, one_hop_leaders, ["node"])
        .groupBy(F.col("other").alias("node"))
        .agg(F.expr("min(best).node AS leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(node, other)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration contracts every node into a nearby
    leader and continues with the edges between leaders. Leader priority is random, so any graph
    shrinks by a constant factor per iteration and long chains take a logarithmic number of
    iterations. Nodes with only self-loops are omitted.
    """
    leader_mappings = []
    remaining_edges = materialize(edges.filter("node != other").distinct(), "edges")
    while not remaining_edges.isEmpty():
        leaders = materialize(
            _elect_leaders(remaining_edges, len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        for _ in ("node", "other"):
            remaining_edges = salted_join(
                remaining_edges, leaders, ["node"]
            ).selectExpr("other AS node", "leader AS other")
        contracted_edges = remaining_edges.filter("node != other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        remaining_edges = materialize(contracted_edges.distinct(), "edges")
    labels = remaining_edges.selectExpr("node", "other AS component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = salted_join(leaders, leader_labels, ["leader"], "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def jaccard_self_join(members: DataFrame, min_size: int) -> DataFrame:
    """Find all set pairs with Jaccard similarity >= 1/2, given distinct ``(name, member)`` rows.

    Prefix filtering (Xiao et al., WWW 2008) gives an exact result without generating pairs for
    every shared member. With members sorted by ascending frequency, matching sets must share one
    from the first third of the smaller set and the first half of the larger. Very frequent members
    sort last, so they do not generate candidate pairs.
    """
    sizes = (
        members.groupBy("name")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = members.groupBy("member").agg(F.count("*").alias("sets"))
    frequency_window = BlockedWindow(
        ["name"], F.expr("sets * 64 + pmod(xxhash64(member), 64)"), ["member"]
    )
    hot_sets = find_hot_keys(members, ["name"])
    hot_members = find_hot_keys(members, ["member"])
    with_sizes = salted_join(members, sizes, ["name"], hot=hot_sets)
    with_frequencies = salted_join(with_sizes, frequencies, ["member"], hot=hot_members)
    ranked = materialize(
        frequency_window.rank(with_frequencies).drop("sets"), "members"
    )

    def get_prefix(side: str, divisor: int) -> DataFrame:
        return ranked.filter(f"rank <= size DIV {divisor}").selectExpr(
            "member",
            f"name AS {side}",
            f"size AS {side}_size",
            f"size - rank - 1 AS {side}_rest",
        )

    pair_keys = ["small", "large", "small_size", "large_size"]
    overlap_predicate = "3 * ({}) >= small_size + large_size"
    candidates = (
        salted_join(
            get_prefix("large", 2), get_prefix("small", 3), ["member"], hot=hot_members
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter("large_size <= 2 * small_size")
        .groupBy(*pair_keys)
        .agg(F.expr("count(*) + least(min(small_rest), min(large_rest)) AS at_most"))
        .filter(overlap_predicate.format("at_most"))
    )
    small_members = ranked.selectExpr("name AS small", "member")
    candidate_members = salted_join(small_members, candidates, ["small"], hot=hot_sets)
    large_members = ranked.selectExpr("name AS large", "member")
    return (
        candidate_members.join(large_members, ["large", "member"], "left_semi")
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("shared"))
        .filter(overlap_predicate.format("shared"))
        .selectExpr(
            "least(small, large) AS name_a",
            "greatest(small, large) AS name_b",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )
