"""Fill open requests with idle employees who have worked on the project, first come first served.

Within each period, requests are processed in ``alloc_row_id`` order. A request gets the lowest
unassigned account from the *queue* of its project's candidates with the required job title, falling
back to the queue of all the project's candidates. One assignment can affect all later ones, but
only within a *pool*, a connected component of projects that share candidates.

Pools are sharded by account, and requests move between shards until none is rejected. This is
deferred acceptance (Gale and Shapley, 1962). Since all candidates prefer the earlier request, it
gives the same result as sequential processing. A shard is reprocessed only if its requests have
changed, and a pool leaves the loop as soon as it converges.
"""

from collections import defaultdict
from functools import reduce
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.operators import demand
from crewload.operators.graphs import connected_components
from crewload.operators.skew import BlockedWindow, find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.supply import with_profile
from crewload.operators.utilization import compute_weekly_totals
from crewload.schema import IDLE
from crewload.session import materialize

_REQUEST_KEYS = ["period", "alloc_row_id"]
_POOL_KEYS = ["period", "pool"]
_SHARD_KEYS = [*_POOL_KEYS, "shard"]
# A null title identifies the fallback queue of all the project's candidates.
_QUEUE_KEYS = ["period", "project", "title"]


def _find_candidates(staffing: Staffing, requests: DataFrame) -> DataFrame:
    """Find each period's idle employees with an earlier booking on a project with open requests."""
    idle_weeks = (
        compute_weekly_totals(staffing)
        .filter(F.col("status") == IDLE)
        .select("acc", "period")
    )
    bookings = demand.filter_assigned(staffing.allocations)
    experience = bookings.groupBy(F.col("username").alias("acc"), "project").agg(
        F.min("from_date").alias("since")
    )
    idle_employees = with_profile(idle_weeks, staffing.employees, "job_title")
    eligible = (
        salted_join(
            experience,
            idle_employees,
            ["acc"],
            hot=find_hot_keys(bookings, ["username"]),
        )
        .filter(F.col("since") < staffing.calendar.periods.first_date())
        .selectExpr("period", "acc", "project", "job_title AS title")
    )
    requesting_projects = requests.select("period", "project").distinct()
    return salted_join(
        eligible, requesting_projects, ["period", "project"], "left_semi"
    )


def _assign_shards(candidates: DataFrame, shard_size: int) -> DataFrame:
    """Add each candidate's ``pool``; range-partition into shards of about ``shard_size`` rows."""
    first_projects = candidates.groupBy("period", "acc").agg(
        F.min("project").alias("lowest")
    )
    edges = salted_join(candidates, first_projects, ["period", "acc"]).selectExpr(
        "struct(period, project) AS node", "struct(period, lowest AS project) AS other"
    )
    pools = connected_components(edges).selectExpr(
        "node.*", "component.project AS pool"
    )
    return (
        salted_join(candidates, pools, ["period", "project"], "left")
        .withColumn("pool", F.coalesce("pool", "project"))
        .repartitionByRange(
            max(1, ceil(candidates.count() / shard_size)), *_POOL_KEYS, "acc"
        )
        .withColumn("shard", F.spark_partition_id())
    )


def _serve(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign candidates to each shard's requests in order, trying the queues in ``titles``."""

    def match_shard(shard_requests: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        queues = defaultdict(list)
        for candidate in sorted(
            shard_candidates.to_pylist(), key=itemgetter("acc"), reverse=True
        ):
            for title in {candidate["title"], None}:
                queues[candidate["project"], title].append(candidate["acc"])
        assigned = set()

        def assign_next_available(project: str, titles: list[str | None]) -> str | None:
            for title in titles:
                queue = queues.get((project, title), [])
                while queue:
                    if (account := queue.pop()) not in assigned:
                        assigned.add(account)
                        return account
            return None

        shard_requests = shard_requests.sort_by("alloc_row_id")
        matches = map(
            assign_next_available,
            shard_requests["project"].to_pylist(),
            shard_requests["titles"].to_pylist(),
        )
        return shard_requests.select(_REQUEST_KEYS).append_column(
            "choice", pa.array(list(matches), pa.string())
        )

    group_keys = ["period", "shard"]
    grouped_requests = requests.select(
        *group_keys, "alloc_row_id", "project", "titles"
    ).groupBy(*group_keys)
    grouped_candidates = candidates.select(
        *group_keys, "acc", "project", "title"
    ).groupBy(*group_keys)
    return grouped_requests.cogroup(grouped_candidates).applyInArrow(
        match_shard, "period int, alloc_row_id bigint, choice string"
    )


def _build_queue_positions(sharded: DataFrame) -> DataFrame:
    """Map each queue position ``place`` to its ``shard`` and the next shard's offset ``resume``."""
    queue_window = Window.partitionBy(*_QUEUE_KEYS).orderBy("shard")
    end_offset = F.sum("people").over(queue_window)
    return (
        sharded.withColumn(
            "title", F.expr("explode(array_distinct(array(title, NULL)))")
        )
        .groupBy(*_QUEUE_KEYS, "shard")
        .agg(F.count("*").alias("people"))
        .withColumns(
            {"end": end_offset, "next_shard": F.lead("shard").over(queue_window)}
        )
        .repartition("shard")
        .selectExpr(
            *_QUEUE_KEYS,
            "shard",
            "IF(next_shard IS NULL, NULL, end) AS resume",
            "explode(sequence(end - people, end - 1)) AS place",
        )
    )


def _advance_queue_positions(pending: DataFrame) -> DataFrame:
    """Advance each request's position past earlier requests in its queue, which take priority.

    This ensures that no shard receives more requests than it has queue positions.
    """
    queue_window = BlockedWindow(
        _QUEUE_KEYS, F.expr("shiftright(alloc_row_id, 20)"), ["alloc_row_id"]
    )
    ranked = queue_window.max_before(
        queue_window.rank(pending), F.expr("place - rank"), "skipped"
    )
    return ranked.withColumn("place", F.expr("greatest(place, skipped + rank)")).select(
        *pending.columns
    )


def _init_pending_requests(requests: DataFrame, sharded: DataFrame) -> DataFrame:
    """Initialize requests that have candidates, setting ``whole`` if those are all in one shard."""
    projects = sharded.groupBy(*_POOL_KEYS, "project").agg(
        F.expr("min(shard) = max(shard) AS whole")
    )
    return salted_join(requests, projects, ["period", "project"]).selectExpr(
        *_REQUEST_KEYS,
        "pool",
        "project",
        "whole",
        "role AS title",
        "0L AS place",
        "CAST(NULL AS INT) AS held_in",
        "CAST(NULL AS STRING) AS acc",
    )


def _run_assignment_pass(
    pending: DataFrame, sharded: DataFrame, positions: DataFrame
) -> DataFrame:
    """Reprocess shards whose requests changed, and drop requests that exhausted their queues.

    A request's ``place`` is its first queue position not yet ruled out, ``acc`` is its tentatively
    assigned account, and ``held_in`` is that account's shard.
    """
    routed = materialize(
        salted_join(
            _advance_queue_positions(pending),
            positions,
            [*_QUEUE_KEYS, "place"],
            "left",
        ),
        "routed",
    )
    moved = routed.filter("shard IS DISTINCT FROM held_in")
    changed_shards = moved.selectExpr(
        *_POOL_KEYS, "explode(array_compact(array(shard, held_in))) AS shard"
    )
    requests, candidates = (
        df.join(changed_shards, _SHARD_KEYS, "left_semi") for df in (routed, sharded)
    )
    titles = F.expr("IF(whole, array(title, NULL), array(title))")
    matches = _serve(requests.withColumn("titles", titles), candidates).withColumn(
        "served", F.lit(True)
    )
    stays_in_queue = "acc IS NOT NULL OR resume IS NOT NULL"
    has_fallback_queue = "title IS NOT NULL AND NOT (whole AND served IS NOT NULL)"
    return (
        routed.join(matches, _REQUEST_KEYS, "left")
        .withColumn(
            "acc",
            F.expr("CASE WHEN served THEN choice WHEN shard = held_in THEN acc END"),
        )
        .filter(f"{stays_in_queue} OR {has_fallback_queue}")
        .withColumns(
            {
                "title": F.expr(f"IF({stays_in_queue}, title, NULL)"),
                "place": F.expr("IF(acc IS NULL, coalesce(resume, 0), place)"),
                "held_in": F.expr("IF(acc IS NULL, NULL, shard)"),
            }
        )
        .select(*pending.columns)
    )


def fill_open_requests(staffing: Staffing, shard_size: int = 500_000) -> DataFrame:
    """Return one row per open request and period with the proposed ``acc``, or null if unfilled.

    ``shard_size`` limits the rows per task and does not affect the result.
    """
    project_allocations = staffing.allocations.filter("project IS NOT NULL")
    requests = demand.get_open_requests(project_allocations, staffing.calendar).select(
        *_REQUEST_KEYS, "project", "role"
    )
    candidates = materialize(_find_candidates(staffing, requests), "candidates")
    sharded = materialize(_assign_shards(candidates, shard_size), "candidates")
    positions = materialize(_build_queue_positions(sharded), "places")
    pending = materialize(_init_pending_requests(requests, sharded), "requests")
    converged_states = []
    while True:
        state = materialize(
            _run_assignment_pass(pending, sharded, positions), "requests"
        )
        active_pools = state.filter("acc IS NULL").select(*_POOL_KEYS).distinct()
        if active_pools.isEmpty():
            break
        converged_states.append(
            salted_join(state, active_pools, _POOL_KEYS, "left_anti")
        )
        pending = salted_join(state, active_pools, _POOL_KEYS, "left_semi")
    assignments = reduce(DataFrame.union, converged_states, state).select(
        *_REQUEST_KEYS, "acc"
    )
    return requests.join(assignments, _REQUEST_KEYS, "left").select(
        "alloc_row_id", *staffing.calendar.periods.labels(), "project", "acc"
    )
