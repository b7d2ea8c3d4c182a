"""Graph analytics on employees and projects linked by shared work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.analytics import projects
from crewload.operators import graphs
from crewload.operators.page_rank import page_rank
from crewload.operators.skew import find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import get_project_work
from crewload.session import materialize


def _get_project_members(staffing: Staffing) -> DataFrame:
    return materialize(
        get_project_work(staffing).select("project", "acc").distinct(), "teams"
    )


def find_similar_teams(staffing: Staffing, min_people: int = 3) -> DataFrame:
    """Find project pairs whose teams have a Jaccard similarity of at least 0.5."""
    pairs = graphs.jaccard_self_join(
        _get_project_members(staffing).toDF("name", "member"), min_people
    )
    return pairs.toDF("project_a", "project_b", "shared_people", "similarity")


def find_staffing_pools(staffing: Staffing) -> DataFrame:
    """Find each account's pool: its connected component in the employee-project graph.

    Each account's projects are linked to its first project in sort order, so connected components
    runs on project nodes only.
    """
    members = _get_project_members(staffing)
    first_projects = members.groupBy("acc").agg(F.min("project").alias("node"))
    edges = salted_join(
        members, first_projects, ["acc"], hot=find_hot_keys(members, ["acc"])
    )
    components = graphs.connected_components(
        edges.selectExpr("node", "project AS other")
    )
    nodes = first_projects.unionByName(
        members.selectExpr("project AS node").distinct(), allowMissingColumns=True
    )
    labeled_nodes = materialize(
        salted_join(nodes, components, ["node"], "left").selectExpr(
            "acc", "coalesce(component, node) AS pool"
        ),
        "pools",
    )
    pool_stats = labeled_nodes.groupBy("pool").agg(
        F.min("acc").alias("pool_id"),
        F.count("acc").alias("pool_people"),
        F.expr("count_if(acc IS NULL) AS pool_projects"),
    )
    accounts = labeled_nodes.filter("acc IS NOT NULL")
    return salted_join(
        accounts, pool_stats, ["pool"], hot=find_hot_keys(accounts, ["pool"])
    ).drop("pool")


def compute_project_pagerank(staffing: Staffing) -> DataFrame:
    """Compute each project's PageRank, weighted by employee transitions between main projects."""
    transitions = projects.count_project_transitions(staffing).selectExpr(
        "from_project AS node", "to_project AS other", "moves AS weight"
    )
    edges = materialize(transitions, "moves")
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, other, weight, 0L, node, 0L, weight) AS (node, come, gone)"
        )
        .groupBy("node")
        .agg(F.sum("come").alias("moves_in"), F.sum("gone").alias("moves_out"))
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "project"
    )
