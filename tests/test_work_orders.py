"""Tests for using work orders to correct bookings and evaluate booking anomaly scores."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from crewload.models.booking_hours import evaluate_scores, score_bookings
from crewload.operators.work_orders import compare_with_orders
from crewload.plans.quality import work_order_corrections
from crewload.sources.tables import read_table
from tests.helpers import booking, run_named_query, table, tuples, write_data

MONDAY = date(2023, 3, 6)
FRIDAY = date(2023, 3, 10)
LATER = date(2023, 3, 17)
WEEK = (MONDAY, FRIDAY, 8)


def order(alloc_row_id, from_date, to_date, hours) -> dict:
    terms = {"from_date": from_date, "to_date": to_date, "hours_per_day": hours}
    return {"alloc_row_id": alloc_row_id} | terms


def run_comparison(spark, bookings: list[dict], orders: list[dict]):
    return compare_with_orders(
        table(spark, "allocations", bookings), table(spark, "work_orders", orders)
    )


def test_classifies_and_corrects_data_entry_errors(spark):
    # Synthetic data entry errors: (booking values, order values, date error, hours error).
    cases = [
        (WEEK, WEEK, None, None),
        (WEEK, (None, None, None), None, None),
        ((FRIDAY, MONDAY, 0), WEEK, "swapped", "zero"),
        ((FRIDAY, MONDAY, 8), (MONDAY, None, None), "swapped", None),
        ((FRIDAY, MONDAY, 8), (None, FRIDAY, None), "swapped", None),
        ((None, FRIDAY, None), WEEK, "left_blank", "left_blank"),
        ((LATER, FRIDAY, -8), WEEK, "wrong_start", "sign"),
        ((MONDAY, date.max, 40), WEEK, "wrong_end", "weekly_total"),
        ((FRIDAY, LATER, 80), WEEK, "other", "decimal_point"),
        ((MONDAY, FRIDAY, "0.8"), WEEK, None, "decimal_point"),
        ((MONDAY, FRIDAY, "99999999.9999"), WEEK, None, "other"),
    ]
    bookings = [booking("ann", *case[0]) for case in cases]
    orders = [order(row_id, *case[1]) for row_id, case in enumerate(cases, 1)]
    rows = run_comparison(spark, bookings, orders).orderBy("alloc_row_id").collect()
    assert [(row.date_error, row.hours_error) for row in rows] == [
        case[2:] for case in cases
    ]
    assert [row.mistyped for row in rows] == [any(case[2:]) for case in cases]
    assert {tuple(row.intended) for row in rows} == {WEEK}


def test_uses_latest_non_null_order_value(spark):
    orders = [
        order(1, MONDAY, LATER, 4),
        order(1, None, FRIDAY, 6),
        order(1, None, None, None),
    ]
    comparison_df = run_comparison(
        spark, [booking("ann", *WEEK)] * 2, [*orders, order(99, *WEEK)]
    )
    assert tuples(comparison_df, "alloc_row_id", "work_order_id", "intended.*") == [
        (1, 3, MONDAY, FRIDAY, 6)
    ]


def test_rerun_overwrites_output_tables(spark, tmp_path):
    bookings = [booking("ann", MONDAY, FRIDAY, 40, note="kept"), booking("bob", *WEEK)]
    tables = {"employees": [{"acc": "ann"}, {"acc": "bob"}], "allocations": bookings}
    output_dir = f"{tmp_path}/out"
    for hours, expected_change in ((4, -180), (8, -160)):
        orders = [order(1, MONDAY, FRIDAY, hours)]
        data_dir = write_data(tmp_path / f"data{hours}", **tables, work_orders=orders)
        corrections_df = work_order_corrections(spark, data_dir, output_dir)
        assert tuples(corrections_df, "alloc_row_id", "hours_change") == [
            (1, expected_change)
        ]
    corrected_df = spark.read.parquet(f"{output_dir}/allocations")
    assert tuples(corrected_df, "alloc_row_id", "hours_per_day", "note") == [
        (1, 8, "kept"),
        (2, 8, None),
    ]
    assert tuples(
        spark.read.parquet(f"{output_dir}/corrections"), "original.hours_per_day"
    ) == [(40,)]


def test_corrections_reconcile_with_totals_and_resolve_all_errors(
    spark, odd_dir, tmp_path
):
    corrections = work_order_corrections(spark, odd_dir, str(tmp_path)).collect()
    hours_before = sum(
        float(week["hours"]) for week in run_named_query(odd_dir, "exact_weeks")
    )
    hours_after = (
        spark.read.parquet(f"{tmp_path}/weekly").agg(F.sum("hours")).first()[0]
    )
    assert hours_after != pytest.approx(hours_before)
    assert sum(row.hours_change for row in corrections) == pytest.approx(
        hours_after - hours_before
    )
    corrected_df = spark.read.parquet(f"{tmp_path}/allocations")
    original_df = read_table(spark, odd_dir, "allocations")
    unchanged_columns = ("alloc_row_id", "username", "project", "role", "name", "note")
    assert tuples(corrected_df, *unchanged_columns) == tuples(
        original_df, *unchanged_columns
    )
    comparison_df = compare_with_orders(
        corrected_df, read_table(spark, odd_dir, "work_orders")
    )
    assert comparison_df.filter("mistyped").isEmpty()


def test_precision_and_recall_use_only_labeled_bookings(spark):
    scores = [(1, 9.0), (2, 5.0), (3, 4.0), (4, 1.0), (5, 6.0)]
    labels = [(1, True), (2, False), (3, True), (4, True), (6, True)]
    metrics_df = evaluate_scores(
        spark.createDataFrame(scores, "alloc_row_id long, score double"),
        spark.createDataFrame(labels, "alloc_row_id long, mistyped boolean"),
        thresholds=(4, 8, 10),
    )
    assert list(map(tuple, metrics_df.collect())) == [
        (4, 4, 2 / 3, 2 / 3),
        (8, 1, 1, 1 / 3),
        (10, 0, None, 0),
    ]


def test_high_anomaly_scores_detect_mistyped_bookings(spark, larger_dir):
    allocations_df = read_table(spark, larger_dir, "allocations")
    labels_df = compare_with_orders(
        allocations_df, read_table(spark, larger_dir, "work_orders")
    )
    metrics = evaluate_scores(
        score_bookings(allocations_df), labels_df, thresholds=(4,)
    ).first()
    assert metrics.recall >= 0.85
    assert metrics.precision >= 0.5
