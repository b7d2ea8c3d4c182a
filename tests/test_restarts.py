"""Tests for stored tables and streams: late and duplicate input, failures and recovery."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crewload import YEAR_2023, Calendar
from crewload.operators import skew
from crewload.operators.changes import apply_changes
from crewload.plans import edits, streams
from crewload.plans.statements import get_job_statement
from crewload.sources.files import Folder
from crewload.sources.ledger import EditedSheet, UtilizationLedger
from crewload.sources.versioned import AdditiveTable, VersionedTable
from crewload.streaming.bookings import LiveUtilization, OverbookingAlerts
from crewload.streaming.changes import LeaveConflicts
from crewload.streaming.feeds import read_feed
from tests.helpers import (
    SimulatedCrash,
    arrow_table,
    assert_same_rows,
    booking,
    change,
    inject_failure,
    run_sql,
    count_shuffled_rows,
    table,
    tuples,
    write_data,
)


def before_second_commit(table_name: str):
    """Return a predicate that matches when a table's second batch is written but not committed."""

    def should_fail(folder, name, *_):
        committed_batches = [
            commit for commit in folder.names("_commits") if not commit.endswith("-0")
        ]
        return (
            folder.location.endswith(table_name)
            and name.startswith("_commits")
            and committed_batches
        )

    return should_fail


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        (edits.merge_allocation_changes, "allocations"),
        (edits.incremental_utilization_refresh, "weekly"),
        (streams.stream_weekly_utilization, "weekly"),
        (streams.stream_overbooking_alerts, "alerts"),
        (streams.stream_live_summary, "summary"),
        (streams.stream_booking_state, "states"),
    ],
)
def test_interrupted_job_resumes(
    spark, odd_dir, tmp_path, monkeypatch, job, table_name
):
    inject_failure(monkeypatch, Folder, "write_text", before_second_commit(table_name))
    with pytest.raises((SimulatedCrash, StreamingQueryException)):
        job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path), batches=2)
    assert_same_rows(result_df.toArrow(), run_sql(odd_dir, get_job_statement(job)))


def test_committed_but_unacknowledged_batch_is_applied_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_text = Folder.write_text

    def commit_then_fail(folder, name, text=""):
        original_write_text(folder, name, text)
        if name == "_commits/patch-2":
            raise SimulatedCrash

    job = streams.stream_change_activity
    monkeypatch.setattr(Folder, "write_text", commit_then_fail)
    with pytest.raises(StreamingQueryException):
        job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df.toArrow(), run_sql(odd_dir, get_job_statement(job)))


def test_stale_changes_do_not_overwrite_or_restore_rows_after_compaction(
    spark, tmp_path
):
    sheet = EditedSheet.of_employees(spark, str(tmp_path))
    sheet.table.max_patches = 2
    sheet.seed(
        table(spark, "employees", [{"acc": "ann"}, {"acc": "bob"}, {"acc": "cy"}])
    )
    batches = [
        [change(1, "delete", "2023-02-01", emp_row_id=1)],
        [change(5, "update", "2023-02-01", emp_row_id=2, acc="new")],
        [
            change(6, "update", "2023-01-01", emp_row_id=1, acc="revived"),
            change(4, "update", "2023-02-01", emp_row_id=2, acc="old"),
        ],
    ]
    for version, batch in enumerate(batches + batches[:1], 1):
        sheet.merge(version, table(spark, "employee_changes", batch))
    assert tuples(sheet.read(), "acc", "last_change_id") == [("cy", None), ("new", 5)]
    assert tuples(sheet.read(as_of=1), "acc") == [("bob",), ("cy",)]
    assert (tmp_path / "employees/snapshot/_version=2").is_dir()


def test_catch_up_applies_new_changes_with_earlier_received_time(spark, tmp_path):
    sheet = EditedSheet.of_employees(spark, str(tmp_path))
    sheet.seed(table(spark, "employees", []))
    feed = [
        change(n, "insert", f"2023-0{9 - n}-01", emp_row_id=n, acc=f"u{n}")
        for n in (1, 2)
    ]
    for available_changes in (feed[:1], feed, feed):
        sheet.catch_up(table(spark, "employee_changes", available_changes), batches=3)
    assert tuples(sheet.read(), "acc") == [("u1",), ("u2",)]


def test_failed_batch_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    sheet = EditedSheet.of_employees(spark, str(tmp_path))
    sheet.seed(table(spark, "employees", [{"acc": "ann"}]))
    delete_df = table(
        spark, "employee_changes", [change(1, "delete", "2023-02-01", emp_row_id=1)]
    )
    inject_failure(monkeypatch, Folder, "write_text", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        sheet.merge(1, delete_df)
    assert tuples(sheet.read(), "acc") == [("ann",)]


def test_refresh_rewrites_only_weeks_of_old_and_new_assignee(spark, tmp_path):
    week = ("2023-03-06", "2023-03-10")
    reassignment = change(
        1, "update", "2023-01-05", alloc_row_id=1, **booking("bob", *week)
    )
    data_dir = write_data(
        tmp_path / "data",
        employees=[{"acc": acc} for acc in ("ann", "bob", "cy")],
        allocations=[booking("ann", *week), booking("cy", *week)],
        allocation_changes=[reassignment],
    )
    edits.incremental_utilization_refresh(spark, data_dir, str(tmp_path))
    patch_df = spark.read.parquet(f"{tmp_path}/weekly/patch")
    assert tuples(patch_df, "acc", "previous_status") == [
        ("ann", "Allocated"),
        ("bob", "IDLE"),
    ]
    with pytest.raises(ValueError, match="holds the weeks of 2023-01-01"):
        UtilizationLedger(spark, str(tmp_path), Calendar.of_year(2024))


def test_refresh_shuffles_only_affected_weeks(spark, tmp_path):
    ledger = UtilizationLedger(spark, str(tmp_path), YEAR_2023)
    bookings_df = table(
        spark, "allocations", [booking("ann", "2023-03-06", "2023-03-10")]
    )
    ledger.seed(table(spark, "employees", [{"acc": "ann"}]), bookings_df)
    rescheduled = booking("ann", "2023-11-06", "2023-11-10", alloc_row_id=1)
    changes_df = table(
        spark, "allocation_changes", [change(1, "update", "2023-02-01", **rescheduled)]
    )
    ledger.apply(1, table(spark, "employee_changes", []), changes_df)
    assert tuples(ledger.utilization().filter("hours > 0"), "month", "week_number") == [
        (11, 2)
    ]
    assert count_shuffled_rows(ledger._changed_weeks(1)) < len(YEAR_2023.periods)


def test_merge_preserves_extra_columns_with_arbitrary_names(spark, tmp_path):
    extra_columns = {name: F.lit(name) for name in ("client", "row", "a.b")}
    employees_df = table(
        spark, "employees", [{"acc": "ann"}, {"acc": "bob"}]
    ).withColumns(extra_columns)
    changes = [change(1, "update", "2023-02-01", emp_row_id=2, acc="new")]
    changes_df = table(spark, "employee_changes", changes).withColumn(
        "client", F.lit("Acme")
    )
    EditedSheet.of_employees(spark, str(tmp_path)).seed(employees_df)
    sheet = EditedSheet.of_employees(spark, str(tmp_path))
    sheet.catch_up(changes_df, batches=1)
    merged_df = sheet.read().drop("last_change_id")
    assert merged_df.columns == employees_df.columns
    assert tuples(merged_df) == tuples(
        apply_changes(employees_df, changes_df, "emp_row_id")
    )


@pytest.fixture
def buckets_read(monkeypatch) -> dict[str, set]:
    """Record which buckets are read, keyed by table name."""
    buckets_by_table = defaultdict(set)
    original_load = VersionedTable._load

    def load_spy(stored_table, *args):
        snapshot_df, patches_df = original_load(stored_table, *args)
        for df in (snapshot_df, patches_df) if stored_table.bucket_by else ():
            input_files = " ".join(
                file for (file,) in df.select(F.input_file_name()).collect()
            )
            buckets_by_table[stored_table.folder.name].update(
                re.findall(r"_bucket=(\d+)", input_files)
            )
        return snapshot_df, patches_df

    monkeypatch.setattr(VersionedTable, "_load", load_spy)
    return buckets_by_table


def test_small_batch_reads_one_bucket_per_table(spark, tmp_path, buckets_read):
    employees = [{"acc": f"u{n}"} for n in range(100)]
    bookings = [
        booking(employee["acc"], "2023-03-06", "2023-03-10") for employee in employees
    ]
    ledger = UtilizationLedger(spark, str(tmp_path), YEAR_2023)
    ledger.seed(
        table(spark, "employees", employees), table(spark, "allocations", bookings)
    )
    assert len(buckets_read["weekly"]) > 10
    buckets_read.clear()
    departure = change(
        1, "update", "2023-02-01", emp_row_id=1, acc="u0", unit_to="2023-06-30"
    )
    cancellation = change(1, "delete", "2023-02-01", alloc_row_id=1)
    feeds = {"employee_changes": [departure], "allocation_changes": [cancellation]}
    ledger.apply(1, *(table(spark, name, rows) for name, rows in feeds.items()))
    bucket_counts = {name: len(buckets) for name, buckets in buckets_read.items()}
    assert bucket_counts == dict.fromkeys(
        ("employees", "allocations", "steps", "weekly"), 1
    )


@pytest.mark.parametrize("bucket_by", [[], ["id"]])
def test_append_only_table_keeps_each_row_exactly_once(spark, tmp_path, bucket_by):
    writer = VersionedTable(
        spark, f"{tmp_path}/log", "id bigint", bucket_by=bucket_by, max_patches=2
    )
    for version in range(1, 8):
        writer.update(version, spark.range(version, version + 1))
    reader = VersionedTable(spark, f"{tmp_path}/log", "id bigint")
    assert tuples(reader.read()) == [(n,) for n in range(1, 8)]
    assert tuples(reader.read(as_of=3)) == [(1,), (2,), (3,)]


@pytest.fixture(params=[VersionedTable, AdditiveTable])
def counters(request, spark, tmp_path) -> VersionedTable:
    """Return a table of 100 keys initialized to 0 that compacts after every second patch."""
    stored_table = request.param(
        spark, f"{tmp_path}/t", "id bigint, value bigint", ["id"], ["id"], 2
    )
    stored_table.replace(0, spark.range(100).selectExpr("id", "0L AS value"))
    return stored_table


def test_key_lookup_prunes_bucket_partitions(spark, counters):
    counters.update(1, spark.range(100).selectExpr("id", "id AS value"))
    result_df = counters.read_some(spark.range(7, 8))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    pruned_scans = re.findall(r"PartitionFilters: \[[^\]]*_bucket", plan)
    assert len(pruned_scans) == plan.count("FileScan") == 2
    assert tuples(result_df) == [(7, 7)]


def test_stored_table_is_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    stored_table = VersionedTable(
        spark, f"{tmp_path}/t", "id bigint, value bigint", ["id"], ["id"]
    )
    stored_table.replace(0, spark.range(5000).selectExpr("id", "0L AS value"))
    updated_keys_df = spark.range(0, 5000, 100)
    stored_table.update(1, updated_keys_df.selectExpr("id", "1L AS value"))
    assert sorted(tuples(stored_table.read_some(updated_keys_df))) == [
        (n, 1) for n in range(0, 5000, 100)
    ]
    assert sorted(tuples(stored_table.read())) == [
        (n, int(n % 100 == 0)) for n in range(5000)
    ]
    assert count_shuffled_rows(stored_table.read_some(updated_keys_df)) < 500
    assert count_shuffled_rows(stored_table.read()) < 500


def test_compaction_rewrites_only_patched_buckets(
    spark, tmp_path, counters, monkeypatch
):
    def update_counter(counter_id: int) -> None:
        counters.update(
            counter_id,
            spark.range(counter_id, counter_id + 1).selectExpr("id", "id AS value"),
        )

    update_counter(1)
    inject_failure(
        monkeypatch,
        Folder,
        "write_text",
        lambda _, name, *__: name.endswith("snapshot-2"),
    )
    with pytest.raises(SimulatedCrash):
        update_counter(2)
    for counter_id in range(2, 6):
        update_counter(counter_id)
    for version in (2, 4):
        assert (
            1
            <= len(list(tmp_path.glob(f"t/snapshot/_version={version}/_bucket=*")))
            <= 2
        )
    for as_of in (1, 2, 5):
        assert sorted(tuples(counters.read(as_of))) == [
            (n, n * (n <= as_of)) for n in range(100)
        ]


def land_file(spark, base_dir, table_name: str, rows: list[dict]):
    """Write a Parquet file to a table's landing directory and return a stream that reads it."""
    landing_dir = base_dir / table_name
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return read_feed(spark, str(landing_dir), table_name)


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    job = OverbookingAlerts(spark, f"{tmp_path}/out")
    alerts = []
    for hours in (8, 1, 2):
        batch = [booking("ann", "2023-03-10", "2023-03-12", hours)]
        job.start(land_file(spark, tmp_path, "allocations", batch)).awaitTermination()
        alerts.append(tuples(job.alerts.read(), "hours", "bookings"))
    assert alerts == [[], [(9, 2)], [(9, 2)]]
    assert tuples(job.totals.read(), "hours", "bookings") == [(11, 3)]


def test_alerts_store_only_booking_endpoints_and_affected_days(spark, tmp_path):
    job = OverbookingAlerts(spark, f"{tmp_path}/out")
    for dates in (("2022-06-01", "2024-06-01"), ("2023-03-10", "2023-03-13")):
        query = job.start(
            land_file(spark, tmp_path, "allocations", [booking("ann", *dates, 9)])
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert job.steps.read().count() == 4
    assert tuples(job.alerts.read(), "hours", "bookings") == [(9, 1)] * 260
    assert tuples(job.totals.patch(2), "hours", "bookings") == [(18, 2)] * 2


def test_streamed_bookings_without_a_date_are_quarantined(spark, tmp_path):
    job = LiveUtilization(spark, f"{tmp_path}/out")
    batch = [booking(None, None, None), booking("ann", "2023-03-06", None)]
    stream = land_file(spark, tmp_path, "allocations", batch)
    job.start(table(spark, "employees", [{"acc": "ann"}]), stream).awaitTermination()
    assert tuples(job.quarantine.read(), "alloc_row_id") == [(2,)]
    assert tuples(job.utilization(), "status") == [("IDLE",)] * 59


def test_conflict_is_appended_once_regardless_of_arrival_order(spark, tmp_path):
    def make_insert(change_id):
        row = booking("ann", "2023-03-08", "2023-03-20", alloc_row_id=change_id)
        return change(change_id, "insert", "2023-01-01", **row)

    leave_fields = {
        "acc": "ann",
        "off_type": "Sick",
        "off_from": "2023-03-06",
        "off_to": "2023-03-10",
    }
    leave = change(9, "update", "2023-03-01", emp_row_id=1, **leave_fields)
    job = LeaveConflicts(spark, f"{tmp_path}/out")
    for leaves, bookings in (
        ([], [make_insert(1)]),
        ([leave], []),
        ([leave], [make_insert(1), make_insert(2)]),
    ):
        job.start(
            land_file(spark, tmp_path, "employee_changes", leaves),
            land_file(spark, tmp_path, "allocation_changes", bookings),
        ).awaitTermination()
    assert tuples(job.read(), "leave_change_id", "booking_change_id") == [
        (9, 1),
        (9, 2),
    ]


def test_streamed_booking_reads_only_affected_buckets(spark, tmp_path, buckets_read):
    employees_df = table(spark, "employees", [{"acc": f"u{n}"} for n in range(50)])
    utilization_job = LiveUtilization(spark, f"{tmp_path}/a")
    alerts_job = OverbookingAlerts(spark, f"{tmp_path}/b")
    initial_batch = [booking(f"u{n}", "2023-01-01", "2023-06-30", 9) for n in range(50)]
    for batch in (initial_batch, [booking("u0", "2023-03-06", "2023-03-10")]):
        stream = land_file(spark, tmp_path, "allocations", batch)
        buckets_read.clear()
        for query in (
            utilization_job.start(employees_df, stream),
            alerts_job.start(stream),
        ):
            query.awaitTermination()
    assert len(buckets_read["attendance"]) == len(buckets_read["alerts"]) == 1
    assert alerts_job.alerts.patch(2).isEmpty()


def test_stream_rejects_file_missing_required_column(spark, tmp_path):
    rows = arrow_table("allocations", [booking("ann", "2023-03-06", "2023-03-06", 9)])
    stream = land_file(spark, tmp_path, "allocations", [])
    pq.write_table(rows.drop_columns("note"), tmp_path / "allocations/plain.parquet")
    job = OverbookingAlerts(spark, f"{tmp_path}/out")
    job.start(stream).awaitTermination()
    pq.write_table(
        rows.drop_columns("hours_per_day"), tmp_path / "allocations/short.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="short.parquet lacks .* hours_per_day"
    ):
        job.start(stream).awaitTermination()
    pq.write_table(rows, tmp_path / "allocations/short.parquet")
    job.start(stream).awaitTermination()
    assert tuples(job.totals.read(), "hours", "bookings") == [(18, 2)]


def test_resumed_conflict_job_keeps_salting_config(spark, tmp_path):
    LeaveConflicts(spark, str(tmp_path), hot=[7], salts=64)
    resumed = LeaveConflicts(spark, str(tmp_path), salts=2)
    assert (resumed.hot, resumed.salts) == ([7], 64)
