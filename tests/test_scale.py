"""Tests for query plan properties that matter on a cluster: pruning, partial results and skew."""

import re
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crewload.operators import skew
from crewload.operators.changes import apply_changes
from crewload.operators.skew import BlockedWindow, find_hot_keys, salted_join
from crewload.plans import (
    days,
    edits,
    people,
    quality,
    report,
    staffing,
    streams,
    uploads,
)
from crewload.plans.statements import get_job_statement
from crewload.session import clone_session, new_working_folder
from crewload.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql

# Disable adaptive broadcast joins to mimic large inputs, and scale the thresholds to the test data.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_weekly_report_prunes_columns_and_pushes_down_date_filters(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = final_plan(report.period_idle_headcount(session, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "allocations.parquet" in line)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "username",
        "from_date",
        "to_date",
        "hours_per_day",
    ]
    assert "LessThanOrEqual(from_date,2023-03-10)" in scan
    assert "GreaterThanOrEqual(to_date,2023-03-06)" in scan


def test_total_headcount_does_not_scan_bookings(spark, sample_dir):
    for job in (report.total_headcount, report.period_total_headcount):
        assert "allocations.parquet" not in final_plan(job(spark, sample_dir))


def test_date_filters_are_pushed_down_through_salted_join(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_HOT_ROWS", 1)
    session = clone_session(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(edits.status_restatements(session, sample_dir))
    scans = [line for line in plan.splitlines() if "/allocations.parquet" in line]
    assert "_salt" in plan and scans
    assert all("LessThanOrEqual(from_date,2023-12-31)" in scan for scan in scans)


def test_weekly_table_uses_two_shuffles_and_no_join(spark, sample_dir):
    for job in (report.weekly_totals, people.rolling_utilization, people.idle_spells):
        plan = final_plan(job(spark, sample_dir))
        assert plan.count("Exchange hashpartitioning") == 2
        assert "Join" not in plan


def test_small_change_feed_does_not_shuffle_base_table(spark, sample_dir):
    employees_df = read_table(spark, sample_dir, "employees")
    changes_df = read_table(spark, sample_dir, "employee_changes")
    base_plan = final_plan(apply_changes(employees_df, changes_df, "emp_row_id")).split(
        "employees.parquet"
    )[0]
    assert "BroadcastHashJoin" in base_plan and "Exchange" not in base_plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = final_plan(people.top_unbooked_by_branch(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def rows_per_task(df):
    return df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("salted", [True, False])
def test_lookup_join_distributes_hot_key_across_partitions(spark, how, salted):
    session = clone_session(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": not salted}
    )
    skewed_df = session.range(0, 90_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, NULL, id % 997) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        how,
        find_hot_keys(skewed_df, ["key"]) if salted else (),
    )
    partition_sizes = rows_per_task(joined_df)
    assert partition_sizes.sum() == 90_000
    assert partition_sizes.max() < 9_000


@pytest.mark.parametrize(
    "job",
    [
        days.daily_load,
        edits.status_restatements,
        people.booking_overlap_counts,
        quality.duplicate_bookings,
        quality.input_validation,
        quality.repair_bookings,
        report.allocated_detail,
        staffing.similar_project_teams,
        staffing.staffing_pools,
        streams.stream_leave_conflicts,
        uploads.export_line_rejects,
    ],
)
def test_large_input_plans_match_reference_sql(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        job(spark, odd_dir).toArrow(), run_sql(odd_dir, get_job_statement(job))
    )


def max_shuffle_partitions(plan: str, key_pattern: str) -> int:
    """Return the max partition count of shuffles on ``key_pattern``, ignoring expression IDs."""
    normalized_plan = re.sub(r"#\d+L?", "", plan)
    return max(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key_pattern}, (\d+)\), [A-Z]",
                normalized_plan,
            ),
        )
    )


def test_shuffle_partitions_scale_beyond_session_default(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 200)
    job = edits.summary_as_known
    summary_df = job(spark, sample_dir)
    plan = final_plan(summary_df)
    assert (
        max_shuffle_partitions(plan, "acc") > 8
        and max_shuffle_partitions(plan, "alloc_row_id") > 8
    )
    assert_same_rows(summary_df.toArrow(), run_sql(sample_dir, get_job_statement(job)))


@pytest.mark.parametrize("few", [0, 1000])
def test_restatement_join_partitions_scale_with_input_size(
    spark, sample_dir, monkeypatch, few
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 200)
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", few)
    job = edits.status_restatements
    restatements_df = job(spark, sample_dir)
    plan = final_plan(restatements_df)
    for key_pattern in ("acc", "acc, period", r"xxhash64\(struct\(username.*"):
        assert max_shuffle_partitions(plan, key_pattern) > 8
    assert not re.search(
        r"hashpartitioning\(xxhash64\(struct\(username.*ENSURE_REQUIREMENTS", plan
    )
    assert_same_rows(
        restatements_df.toArrow(), run_sql(sample_dir, get_job_statement(job))
    )


def test_blocked_window_matches_regular_window(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, "a", "a", "b"]), n, rng.randint(-9, 99)) for n in range(200)
    ]
    window = BlockedWindow(["key"], F.expr("nullif(n DIV 16, 0)"), ["n"])
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )
    totals_df = window.sum_before(df, F.col("value"), "total")
    actual = window.max_before(totals_df, F.col("value"), "peak").orderBy("n").collect()
    for key in (None, "a", "b"):
        preceding = [value for row_key, _, value in rows if row_key == key][:-1]
        assert [row.total for row in actual if row.key == key] == [
            0,
            *accumulate(preceding),
        ]
        assert [row.peak for row in actual if row.key == key] == [
            None,
            *accumulate(preceding, max),
        ]


def test_cloned_session_inherits_runtime_config(spark):
    options = {"spark.task.maxFailures": "4", "fs.example.region": "north"}
    parent = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "1"})
    assert clone.conf.get("fs.example.region") == "north"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (parent, clone)
    ] == ["8", "1"]


def test_working_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_working_folder(cluster_session, "edges")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_working_folder(cluster_session, "edges").startswith(
        "hdfs:///shared/edges-"
    )
