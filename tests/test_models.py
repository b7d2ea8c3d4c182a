"""Tests for models and sketches: held-out accuracy, data leakage and determinism."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from math import isfinite
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewload.models.booking_hours import estimate_hours, score_bookings
from crewload.models.forecast import forecast_title_hours
from crewload.models.idle_risk import predict_idleness
from crewload.models.profiles import SHARE_COLUMNS, assign_profiles
from crewload.plans import people, predictions, staffing
from crewload.plans.defaults import HOURS_HELD_OUT_FROM, PREDICT_FROM
from crewload.sources.tables import read_staffing
from tests.helpers import (
    booking,
    dates_between,
    make_staffing,
    run_named_query,
    table,
    tuples,
)


def test_idle_risk_outperforms_base_rate(spark, larger_dir):
    weeks = run_named_query(larger_dir, "exact_weeks")
    base_rate = fmean(week["hours"] == 0 for week in weeks if week["month"] <= 9)
    rows = predictions.idle_risk_model(spark, larger_dir).collect()
    brier_score = fmean((row.idle_probability - row.is_idle) ** 2 for row in rows)
    assert brier_score <= 0.6 * fmean((base_rate - row.is_idle) ** 2 for row in rows)


def test_idle_risk_covers_every_held_out_week(spark, odd_dir):
    rows = predictions.idle_risk_model(spark, odd_dir).collect()
    assert all(0 <= row.idle_probability <= 1 for row in rows)
    assert sorted(
        (row.acc, row.month, row.week_number, row.is_idle) for row in rows
    ) == sorted(
        (week["acc"], week["month"], week["week_number"], week["hours"] == 0)
        for week in run_named_query(odd_dir, "exact_weeks")
        if week["month"] > 9
    )


def test_predictions_have_no_target_leakage(spark, sample_dir):
    original = read_staffing(spark, sample_dir)

    def zero_hours_from(cutoff: date):
        hours = F.expr(
            f"IF(from_date >= DATE '{cutoff}', hours_per_day * 0, hours_per_day)"
        )
        return replace(
            original,
            allocations=original.allocations.withColumn("hours_per_day", hours),
        )

    def get_first_week_risks(tables):
        first_week_df = predict_idleness(tables, PREDICT_FROM).where(
            "month = 10 AND week_number = 1"
        )
        return tuples(first_week_df.drop("is_idle"))

    def get_forecasts(tables):
        return tuples(forecast_title_hours(tables, PREDICT_FROM).drop("actual_hours"))

    def get_estimates(tables):
        return tuples(
            estimate_hours(tables.allocations, HOURS_HELD_OUT_FROM).drop(
                "hours_per_day"
            )
        )

    assert get_first_week_risks(original) == get_first_week_risks(
        zero_hours_from(PREDICT_FROM)
    )
    assert get_forecasts(original) == get_forecasts(zero_hours_from(PREDICT_FROM))
    assert get_estimates(original) == get_estimates(
        zero_hours_from(HOURS_HELD_OUT_FROM)
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.idle_risk_model,
        predictions.job_title_hours_forecast,
        predictions.utilization_profiles,
        predictions.project_recommendations,
        predictions.missing_hours_estimates,
        predictions.unusual_booking_scores,
    ],
)
def test_results_are_independent_of_partitioning(spark, sample_dir, job):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert tuples(job(spark, sample_dir)) == tuples(job(other_session, sample_dir))


def hours_by_job_title(data_dir: str) -> tuple[Counter, Counter]:
    titles = {
        row["acc"]: row["job_title"] for row in run_named_query(data_dir, "first_rows")
    }
    train_hours, weekly_hours = Counter(), Counter()
    for week in run_named_query(data_dir, "exact_weeks"):
        weekly_hours[titles[week["acc"]], week["month"], week["week_number"]] += week[
            "hours"
        ]
        if week["month"] <= 9:
            train_hours[titles[week["acc"]]] += week["hours"]
    return train_hours, weekly_hours


def test_forecast_outperforms_mean_baseline(spark, larger_dir):
    train_hours, _ = hours_by_job_title(larger_dir)
    rows = predictions.job_title_hours_forecast(spark, larger_dir).collect()
    total_error = sum(abs(row.forecast_hours - row.actual_hours) for row in rows)
    assert total_error < sum(
        abs(float(train_hours[row.job_title]) / 44 - row.actual_hours) for row in rows
    )


def test_forecast_covers_every_known_title_and_held_out_period(spark, odd_dir):
    train_hours, weekly_hours = hours_by_job_title(odd_dir)
    rows = predictions.job_title_hours_forecast(spark, odd_dir).collect()
    assert Counter(row.job_title for row in rows) == dict.fromkeys(train_hours, 15)
    for row in rows:
        assert row.actual_hours == float(
            weekly_hours[row.job_title, row.month, row.week_number]
        )
        assert isfinite(row.forecast_hours) and row.forecast_hours >= 0


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir", "odd_dir"])
def test_profiles_form_five_compact_clusters(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    effort_flags = defaultdict(list)
    for week in run_named_query(data_dir, "exact_weeks"):
        effort = week["effort"]
        effort_flags[week["acc"]].append(
            [effort == 0, 0 != effort < 1, effort == 1, effort > 1]
        )
    assignments = predictions.utilization_profiles(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    points = assignments[list(SHARE_COLUMNS)].to_numpy()
    labels = assignments.profile.to_numpy()
    assert sorted(assignments.acc) == sorted(effort_flags)
    assert np.allclose(
        points, [np.mean(effort_flags[acc], axis=0) for acc in assignments.acc]
    )

    stored_profiles = (
        spark.read.parquet(f"{tmp_path}/profiles").orderBy("profile").toPandas()
    )
    centroids = stored_profiles[list(SHARE_COLUMNS)].to_numpy()
    assert np.allclose(
        centroids, [points[labels == label].mean(axis=0) for label in range(5)]
    )
    assert list(stored_profiles.people) == list(np.bincount(labels))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert assigned_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_each_pattern_gets_own_profile_when_fewer_patterns_than_clusters(spark):
    tables = make_staffing(
        spark, ["ann", "bob", "cy"], [booking("ann", "2023-01-01", "2023-12-31")]
    )
    assert tuples(assign_profiles(tables), "acc", "profile") == [
        ("ann", 0),
        ("bob", 1),
        ("cy", 1),
    ]


def work_before_and_after(data_dir: str) -> tuple[dict, dict]:
    train_projects = defaultdict(set)
    held_out_projects = defaultdict(set)
    for day in run_named_query(data_dir, "project_days"):
        (train_projects if day["month"] <= 9 else held_out_projects)[day["acc"]].add(
            day["project"]
        )
    return train_projects, held_out_projects


def test_recommendations_outperform_popularity_baseline(spark, larger_dir):
    train_projects, held_out_projects = work_before_and_after(larger_dir)
    team_sizes = Counter(
        project for projects in train_projects.values() for project in projects
    )
    by_popularity = sorted(
        team_sizes, key=lambda project: (-team_sizes[project], project)
    )
    baseline_hits = sum(
        len(
            held_out_projects[acc].intersection(
                [p for p in by_popularity if p not in seen][:5]
            )
        )
        for acc, seen in train_projects.items()
    )
    rows = predictions.project_recommendations(spark, larger_dir).collect()
    assert (
        sum(row.project in held_out_projects[row.acc] for row in rows)
        > 2 * baseline_hits
    )


def test_recommends_up_to_five_unseen_projects_per_account(spark, data_dir):
    train_projects, _ = work_before_and_after(data_dir)
    known_projects = set().union(*train_projects.values())
    rows = (
        predictions.project_recommendations(spark, data_dir)
        .orderBy("position")
        .collect()
    )
    assert {row.acc for row in rows} <= set(train_projects)
    for acc, seen in train_projects.items():
        acc_rows = [row for row in rows if row.acc == acc]
        assert [row.position for row in acc_rows] == list(
            range(1, min(5, len(known_projects - seen)) + 1)
        )
        assert len({row.project for row in acc_rows} & (known_projects - seen)) == len(
            acc_rows
        )
        assert [row.score for row in acc_rows] == sorted(
            (row.score for row in acc_rows), reverse=True
        )


def test_hour_estimates_outperform_median_baseline(spark, larger_dir):
    median_hours = median(
        float(row["hours_per_day"])
        for row in run_named_query(larger_dir, "valid_bookings")
        if row["hours_per_day"] is not None and row["from_date"] < HOURS_HELD_OUT_FROM
    )
    estimates_df = predictions.missing_hours_estimates(spark, larger_dir)
    rows = estimates_df.where("kind = 'held_out'").collect()
    mae = fmean(abs(row.estimated_hours - float(row.hours_per_day)) for row in rows)
    assert mae <= 0.85 * fmean(
        abs(median_hours - float(row.hours_per_day)) for row in rows
    )


def test_estimates_cover_all_missing_and_held_out_hours(spark, odd_dir):
    rows = predictions.missing_hours_estimates(spark, odd_dir).collect()
    assert all(0 <= row.estimated_hours <= 24 for row in rows)
    assert sorted((row.alloc_row_id, row.kind == "missing") for row in rows) == sorted(
        (row["alloc_row_id"], row["hours_per_day"] is None)
        for row in run_named_query(odd_dir, "valid_bookings")
        if row["hours_per_day"] is None or row["from_date"] >= HOURS_HELD_OUT_FROM
    )


def test_typos_get_highest_anomaly_scores(spark):
    rng, start = Random(1), date(2023, 3, 6)

    def make_booking(acc, hours, days=None):
        end = start + timedelta(days or rng.randint(4, 25))
        return booking(acc, start, end, hours, project=acc[:4])

    rows = [make_booking(f"full{n % 8}", rng.choice([6, 8, 8])) for n in range(300)]
    rows += [make_booking("part", rng.choice([0.5, 1])) for _ in range(60)]
    # Synthetic typos: an extra digit (twice), a flipped sign, a wrong year, and
    # hours that are an outlier only for the part-time account.
    typos = [
        make_booking("full1", 80),
        make_booking("full1", 80),
        make_booking("full2", -8),
        make_booking("full3", 8, 375),
    ]
    scores_df = score_bookings(
        table(spark, "allocations", [*typos, make_booking("part", 8), *rows])
    )
    top_anomalies = tuples(
        scores_df.orderBy(F.desc("score")).limit(5), "alloc_row_id", "reason"
    )
    assert top_anomalies == [
        (1, "hours"),
        (2, "hours"),
        (3, "hours"),
        (4, "length"),
        (5, "hours"),
    ]


def test_every_booking_gets_a_finite_score(spark, odd_dir):
    rows = predictions.unusual_booking_scores(spark, odd_dir).collect()
    assert all(isfinite(row.score) and row.score >= 0 for row in rows)
    expected = sorted(
        row["alloc_row_id"] for row in run_named_query(odd_dir, "valid_bookings")
    )
    assert sorted(row.alloc_row_id for row in rows) == expected


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_users = defaultdict(set)
    for row in run_named_query(data_dir, "valid_bookings"):
        date_range = max(row["from_date"], date(2023, 1, 1)), min(
            row["to_date"], date(2023, 12, 31)
        )
        for month in {
            day.month
            for day in dates_between(*date_range)
            if row["project"] is not None
        }:
            for period in (
                ("month", month),
                ("quarter", (month + 2) // 3),
                ("year", 1),
            ):
                exact_users[(row["project"], *period)].add(row["username"])
    rows = staffing.approx_project_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_users)
    assert all(
        row.people == pytest.approx(len(exact_users[row[:3]]), rel=0.05) for row in rows
    )


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_effort_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    efforts = defaultdict(list)
    for week in run_named_query(data_dir, "exact_weeks"):
        efforts[week["month"], week["week_number"]].append(week["effort"])
    rows = people.approx_effort_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(efforts)
    for row in rows:
        sorted_efforts = sorted(efforts[row.month, row.week_number])
        ranks = range(
            bisect_left(sorted_efforts, row.effort) + 1,
            bisect_right(sorted_efforts, row.effort) + 1,
        )
        assert row.accounts == len(sorted_efforts)
        rank_error = min(
            abs(rank - len(sorted_efforts) * row.percentile / 100) for rank in ranks
        )
        assert rank_error <= 0.01 * len(sorted_efforts) + 1
