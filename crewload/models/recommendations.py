"""Recommend new projects for each person using association rules between projects.

Two projects are associated when someone started one directly after the other. Only consecutive
transitions are used, rather than all pairs, and every account's history has equal weight, so a
pooled account dominates neither the rules nor the runtime.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.operators.skew import BlockedWindow, find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import get_project_work
from crewload.session import materialize

# Weights and confidences are decimals, so that sums and ties do not depend on row order.
_DECIMAL_TYPE = "DECIMAL(16, 12)"


def _mine_association_rules(history: DataFrame, min_confidence: float) -> DataFrame:
    """Return the ``project`` to ``suggestion`` rules that meet ``min_confidence``.

    Confidence is a share of a project's transitions, so each has at most ``1 / min_confidence`` rules.
    """
    account_window = BlockedWindow(["acc"], F.col("since"), ["project"])
    transitions = account_window.max_before(
        history, F.struct("since", "project"), "before"
    )
    weights = history.groupBy("acc").agg(
        F.expr(f"CAST(1 / count(*) AS {_DECIMAL_TYPE}) AS weight")
    )
    links = materialize(
        salted_join(transitions.filter("before IS NOT NULL"), weights, ["acc"])
        .selectExpr(
            "stack(2, project, before.project, before.project, project) AS (project, suggestion)",
            "weight",
        )
        .groupBy("project", "suggestion")
        .agg(F.sum("weight").alias("weight")),
        "project-links",
    )
    totals = links.groupBy("project").agg(
        F.expr("CAST(sum(weight) AS DOUBLE) AS total")
    )
    return (
        salted_join(links, totals, ["project"])
        .selectExpr(
            "project",
            "suggestion",
            f"CAST(weight / total AS {_DECIMAL_TYPE}) AS confidence",
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def _rank_popular_projects(
    history: DataFrame, accounts: DataFrame, count: int
) -> DataFrame:
    """Return popularity-ranked candidates that include each account's top ``count`` new projects.

    Each of those is at most ``count`` ranks below the top or below one of the account's projects.
    """
    headcounts = history.groupBy("project").agg(F.count("*").alias("people"))
    popularity_window = BlockedWindow(
        [], F.expr("pmod(xxhash64(project), 64) - people * 64"), ["project"]
    )
    ranking = materialize(
        popularity_window.rank(headcounts).drop("people"), "project-ranks"
    )
    ranked_history = salted_join(
        salted_join(history, accounts, ["acc"], "left_semi"), ranking, ["project"]
    )
    candidate_ranks = (
        ranked_history.select("acc", "rank")
        .union(accounts.selectExpr("acc", "-1"))
        .selectExpr("acc", f"explode(sequence(rank + 1, rank + {count})) AS rank")
    )
    return salted_join(candidate_ranks, ranking, ["rank"])


def recommend_projects(
    staffing: Staffing, count: int = 5, min_confidence: float = 0.01
) -> DataFrame:
    """Recommend up to ``count`` new projects to everyone with project work in the calendar.

    A project's score is the total confidence of the rules that lead to it from the person's own
    projects. If the rules yield too few, the most popular projects backfill with lower scores.
    """
    history = materialize(
        get_project_work(staffing)
        .groupBy("acc", "project")
        .agg(F.min("first_date").alias("since")),
        "history",
    )
    rules = _mine_association_rules(history, min_confidence)
    rule_candidates = materialize(
        salted_join(
            history, rules, ["project"], hot=find_hot_keys(history, ["project"])
        )
        .groupBy("acc", F.col("suggestion").alias("project"))
        .agg(F.sum("confidence").cast("double").alias("score"))
        .join(history, ["acc", "project"], "left_anti"),
        "suggestions",
    )
    covered_accounts = (
        rule_candidates.groupBy("acc").count().filter(F.col("count") >= count)
    )
    fallback_accounts = (
        history.select("acc").distinct().join(covered_accounts, "acc", "left_anti")
    )
    fallback_candidates = (
        _rank_popular_projects(history, fallback_accounts, count)
        .select("acc", "project", (min_confidence / (F.col("rank") + 2)).alias("score"))
        .join(history, ["acc", "project"], "left_anti")
    )
    score_window = Window.partitionBy("acc").orderBy(F.desc("score"), "project")
    return (
        rule_candidates.unionByName(fallback_candidates)
        .groupBy("acc", "project")
        .agg(F.max("score").alias("score"))
        .select(
            "acc",
            F.row_number().over(score_window).alias("position"),
            "project",
            "score",
        )
        .filter(F.col("position") <= count)
    )
