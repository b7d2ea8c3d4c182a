"""Tests for open request matching and booking handovers, verified by simulation in Python."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from crewload.analytics import handovers, open_requests, trading
from crewload.analytics.handovers import propose_handovers
from crewload.analytics.open_requests import fill_open_requests
from crewload.plans import staffing
from crewload.session import materialize, clone_session
from crewload.sources.tables import read_staffing
from tests.helpers import (
    booking,
    dates_between,
    count_shuffled_rows,
    make_staffing,
    run_named_query,
    tuples,
    write_data,
)

WEEK = ("2023-03-06", "2023-03-10")


def get_period_key(row) -> tuple:
    return row["year"], row["month"], row["week_number"]


def reference_choices(data_dir: str) -> list[tuple]:
    allocations = sorted(
        run_named_query(data_dir, "scan_allocations"),
        key=lambda row: row["alloc_row_id"],
    )
    titles = {
        row["acc"]: row["job_title"] for row in run_named_query(data_dir, "first_rows")
    }
    weeks = run_named_query(data_dir, "exact_weeks")
    assignments = []
    for period in run_named_query(data_dir, "year_periods"):
        available = {
            w["acc"]
            for w in weeks
            if get_period_key(w) == get_period_key(period) and w["hours"] == 0
        }
        for request in allocations:
            date_range = request["from_date"], request["to_date"]
            if request["username"] is not None or None in (
                request["project"],
                *date_range,
            ):
                continue
            overlaps = max(date_range[0], period["opens"]) <= min(
                date_range[1], period["closes"]
            )
            if not overlaps or (request["hours_per_day"] or 0) <= 0:
                continue
            candidates = available & {
                row["username"]
                for row in allocations
                if row["project"] == request["project"]
                and (row["from_date"] or date.max) < period["opens"]
            }
            role = request["role"]
            preferred = {
                acc for acc in candidates if role is not None and titles[acc] == role
            }
            acc = min(preferred or candidates, default=None)
            available.discard(acc)
            assignments.append(
                (
                    request["alloc_row_id"],
                    *get_period_key(period),
                    request["project"],
                    acc,
                )
            )
    assert any(assignment[-1] is not None for assignment in assignments)
    return sorted(assignments, key=repr)


def test_requests_are_filled_in_row_id_order(spark, data_dir):
    assert tuples(staffing.fill_open_requests(spark, data_dir)) == reference_choices(
        data_dir
    )


def test_sharding_preserves_assignments_for_competing_requests(spark, tmp_path):
    rng = Random(3)
    titles = [None, "Developer", "Tester"]
    employees = [
        {"acc": f"u{n:02}", "job_title": rng.choice(titles)} for n in range(40)
    ]
    past_bookings = [
        booking(employee["acc"], "2022-01-03", "2022-01-07", project=project)
        for employee in employees
        for project in {"big", rng.choice("abc")}
    ]
    requests = [
        booking(
            None,
            *WEEK,
            project=rng.choice(["big", "big", *"abcd"]),
            role=rng.choice(titles),
        )
        for _ in range(60)
    ]
    rows = [
        row | {"alloc_row_id": n * 300_000}
        for n, row in enumerate(past_bookings + requests)
    ]
    data_dir = write_data(tmp_path, employees=employees, allocations=rows)
    sharded_df = fill_open_requests(read_staffing(spark, data_dir), shard_size=25)
    assert tuples(sharded_df) == reference_choices(data_dir)


def test_converged_pools_are_not_reprocessed(spark, tmp_path, monkeypatch):
    projects_per_call = []
    original_serve = open_requests._serve

    def serve_spy(requests, candidates):
        projects_per_call.append({row.project for row in requests.collect()})
        return original_serve(requests, candidates)

    monkeypatch.setattr(open_requests, "_serve", serve_spy)
    teams = {"a": "0", "b": "01", "c": "12", "d": "23", "quiet": "9"}
    past_bookings = [
        booking(acc, "2022-01-03", "2022-01-07", project=p)
        for p in teams
        for acc in teams[p]
    ]
    data_dir = write_data(
        tmp_path,
        employees=[{"acc": acc} for acc in "01239"],
        allocations=past_bookings
        + [booking(None, *WEEK, project=project) for project in teams],
    )
    assert tuples(
        fill_open_requests(read_staffing(spark, data_dir), 2)
    ) == reference_choices(data_dir)
    assert "quiet" in projects_per_call[0] and not any(
        "quiet" in projects for projects in projects_per_call[1:]
    )
    assert projects_per_call[-1] == {"d"}


def full_weeks_gained(moves) -> int:
    relieved_weeks = {
        (move.from_acc, get_period_key(move)) for move in moves if move.relieves_giver
    }
    return len(
        relieved_weeks
        | {(move.to_acc, get_period_key(move)) for move in moves if move.fills_taker}
    )


def make_team_staffing(spark, teams: list[list[list[int]]]):
    """Build a week of staffing with one job title per team and one booking per daily-hours value."""
    members = {
        (t, m): hours for t, team in enumerate(teams) for m, hours in enumerate(team)
    }
    employees = [{"acc": f"{t}.{m}", "job_title": str(t)} for t, m in members]
    bookings = [
        booking(f"{t}.{m}", *WEEK, h)
        for (t, m), hours in members.items()
        for h in hours
    ]
    return make_staffing(spark, employees, bookings).in_week(3, 2)


def most_full_weeks(team: list[list[int]]) -> int:
    excess = [sum(hours) - 8 for hours in team]
    recipients = [n for n, hours in enumerate(excess) if hours < 0]
    offers = [
        (n, hours)
        for n, member_hours in enumerate(team)
        for hours in member_hours
        if hours <= excess[n]
    ]
    max_gain = 0
    for assignment in product(*([donor, *recipients] for donor, _ in offers)):
        new_excess = list(excess)
        for (donor, hours), recipient in zip(offers, assignment, strict=True):
            new_excess[donor] -= hours
            new_excess[recipient] += hours
        if all(old * new >= 0 for old, new in zip(excess, new_excess, strict=True)):
            max_gain = max(max_gain, new_excess.count(0) - excess.count(0))
    return max_gain


def test_small_bookings_are_offered_and_recipient_can_receive_multiple(spark):
    teams = [[[4, 4, 4, 4], []], [[6, 4, 2], [6]], [[8, 1], [8, 5], [2], [6]]]
    moves = propose_handovers(make_team_staffing(spark, teams)).collect()
    assert (
        (full_weeks_gained(moves), len(moves))
        == (sum(map(most_full_weeks, teams)), 5)
        == (6, 5)
    )


def test_handovers_are_close_to_brute_force_optimum(spark):
    rng = Random(5)
    booking_counts = (0, 1, 1, 2, 3, 3)
    teams = [
        [rng.choices([1, 2, 3, 4, 6, 8], k=count) for count in booking_counts]
        for _ in range(60)
    ]
    moves = propose_handovers(make_team_staffing(spark, teams)).collect()
    assert 0.95 <= full_weeks_gained(moves) / sum(map(most_full_weeks, teams)) <= 1


def test_subset_sum_finds_solution_when_one_exists():
    rng = Random(6)
    for _ in range(300):
        size_counts = Counter(
            rng.choices([3, 4, 6, 7, 10, 15, 22], k=rng.randint(0, 7))
        )
        reachable_sums = {
            sum(subset)
            for subset in product(*((0, size) for size in size_counts.elements()))
        }
        for target in range(-1, 60):
            solution = trading.solve_subset_sum(target, size_counts)
            assert solution <= size_counts and sum(solution.elements()) == target * (
                target in reachable_sums
            )


def test_matching_cost_is_independent_of_headcount():
    def compute_quotas(headcount: int) -> list[dict]:
        offers = [
            trading.OfferGroup(n, 3 * headcount, slice(0, 5), n, trading.SPARE)
            for n in (1, 4)
        ]
        recipients = [
            trading.RecipientGroup(capacity, headcount, (1,) * 5, capacity)
            for capacity in (15, 40)
        ]
        return list(trading.HandoverMatcher(offers, recipients).quotas())

    assert [quota["count"] for quota in compute_quotas(10)] == [10] * 5
    assert [quota["count"] for quota in compute_quotas(10**9)] == [10**9] * 5


def test_pooled_account_fills_all_recipients_from_aggregated_offers(spark, monkeypatch):
    offer_counts = []
    original_quotas = handovers._quotas

    def quotas_spy(offers, recipients):
        offer_counts.append(offers.count())
        return original_quotas(offers, recipients)

    monkeypatch.setattr(handovers, "_quotas", quotas_spy)
    moves = propose_handovers(
        make_team_staffing(spark, [[[4] * 300, *[[]] * 120]])
    ).collect()
    assert len({move.alloc_row_id for move in moves}) == len(moves)
    assert set(Counter(move.to_acc for move in moves).values()) == {2}
    assert full_weeks_gained(moves) == 120 and max(offer_counts) <= 2


def test_handovers_are_independent_of_partitioning(spark, monkeypatch):
    rng = Random(7)
    team = [rng.choices([1, 2, 3, 4, 6, 8], k=count % 4) for count in range(300)]
    expected = tuples(propose_handovers(make_team_staffing(spark, [team])))
    monkeypatch.setattr(handovers, "_RANK_BLOCK_BITS", 1)
    monkeypatch.setattr(handovers, "_RANKS_PER_BUCKET", 3)
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    multi_team_df = propose_handovers(
        make_team_staffing(other_session, [team, *[team] * 10])
    )
    assert (
        len(expected) > 50
        and tuples(multi_team_df.filter("job_title = '0'")) == expected
    )


def test_exact_matches_are_found_in_large_teams(spark):
    exact_match = [[8, 2], [6]]
    two_bookings = [[8, 2, 3], [3]]
    two_donors = [[5, 4, 4], [5, 4, 4], []]
    teams = [
        exact_match + [[]] * 100,
        two_bookings + [[7]] * 100,
        two_donors + [[7]] * 100,
        [[6]] * 100,
    ]
    moves_df = propose_handovers(make_team_staffing(spark, teams))
    assert tuples(
        moves_df.filter("job_title < '2'"), "from_acc", "to_acc", "hours"
    ) == [
        ("0.0", "0.1", 10),
        ("1.0", "1.1", 10),
        ("1.0", "1.1", 15),
    ]
    max_gain = sum(map(most_full_weeks, (exact_match, two_bookings, two_donors)))
    assert full_weeks_gained(moves_df.collect()) == max_gain


def test_donor_can_hand_over_to_multiple_job_titles(spark):
    employees = [
        {"acc": f"{title}{n}", "job_title": title} for title in "abc" for n in range(3)
    ]
    booking_specs = [
        ("a", 8, "a"),
        ("a", 1, "b"),
        ("a", 2, "c"),
        ("b", 7, "b"),
        ("c", 6, "c"),
    ]
    bookings = [
        booking(f"{title}{n}", *WEEK, h, role=role)
        for title, h, role in booking_specs
        for n in range(3)
    ]
    moves_df = propose_handovers(
        make_staffing(spark, employees, bookings).in_week(3, 2)
    )
    assert full_weeks_gained(moves_df.collect()) == len(employees)


def test_duplicate_and_missing_work_days_are_weighted_as_in_report(spark):
    employees = [{"acc": "twice"}, {"acc": "twice", "unit_from": WEEK[1]}]
    employees += [{"acc": "late", "unit_from": WEEK[1]}]
    bookings = [booking("twice", *WEEK), booking("twice", WEEK[1], WEEK[1])]
    developers = [employee | {"job_title": "Developer"} for employee in employees]
    moves_df = propose_handovers(
        make_staffing(spark, developers, bookings).in_week(3, 2)
    )
    assert tuples(moves_df, "to_acc", "hours", "relieves_giver", "fills_taker") == [
        ("late", 8, True, True)
    ]


def test_finding_offers_does_not_shuffle_long_bookings_per_week(spark):
    bookings = [booking("ann", "2023-01-01", "2023-12-31", 1)] * 8 + [
        booking("ann", *WEEK, 1)
    ]
    staffing = make_staffing(spark, [{"acc": "ann", "job_title": "Tester"}], bookings)
    offers_df = handovers._offers(
        staffing, materialize(handovers._compute_weekly_balances(staffing), "balances")
    )
    assert tuples(offers_df, "alloc_row_id", "days") == [(n, 5) for n in range(1, 10)]
    assert count_shuffled_rows(offers_df) < 40


def test_ranking_offers_in_blocks_preserves_handovers(spark, monkeypatch):
    staffing = make_team_staffing(spark, [[[4] * 30, [4, 4, 4], *[[]] * 20]])
    expected = tuples(propose_handovers(staffing))
    monkeypatch.setattr(handovers, "_MAX_OFFERS_RANKED_TOGETHER", 5)
    assert expected and tuples(propose_handovers(staffing)) == expected


def test_handovers_prefer_moves_that_help_both_sides(spark):
    employees = [
        {"acc": acc, "job_title": "Developer"}
        for acc in ("over", "over2", "short", "idle")
    ]
    employees += [
        {"acc": "tester", "job_title": "Tester"},
        {"acc": "late", "job_title": "Developer", "unit_from": "2023-03-07"},
    ]
    booking_specs = [
        ("over", 8),
        ("over", 2),
        ("over2", 8),
        ("over2", 3),
        ("short", 6),
        ("tester", 5),
    ]
    moves_df = propose_handovers(
        make_staffing(
            spark, employees, [booking(a, *WEEK, h) for a, h in booking_specs]
        )
    )
    assert tuples(
        moves_df, "from_acc", "to_acc", "hours", "relieves_giver", "fills_taker"
    ) == [
        ("over", "short", 10, True, True),
        ("over2", "idle", 15, True, False),
    ]


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_every_handover_yields_a_full_week_without_overshooting(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    day_counts = Counter()
    excess = defaultdict(Decimal)
    for day in run_named_query(data_dir, "exact_daily_load"):
        day_counts[day["acc"], day["date"]] += 1
        excess[day["acc"], get_period_key(day)] += day["hours"] - 8
    bookings = {
        row["alloc_row_id"]: row for row in run_named_query(data_dir, "valid_bookings")
    }
    titles = {
        row["acc"]: row["job_title"] for row in run_named_query(data_dir, "first_rows")
    }
    full_weeks_before = sum(hours == 0 for hours in excess.values())

    moves = staffing.rebalance_overbooking(spark, data_dir).collect()
    handover_counts = Counter()
    for move in moves:
        row = bookings[move.alloc_row_id]
        assert (row["username"], titles[move.to_acc]) == (move.from_acc, move.job_title)
        assert row["from_date"] <= move.first_date <= move.last_date <= row["to_date"]
        for day in dates_between(move.first_date, move.last_date):
            handover_counts[move.alloc_row_id, day] += 1
            for acc, sign in ((move.from_acc, -1), (move.to_acc, 1)):
                assert day_counts[acc, day]
                excess[acc, get_period_key(move)] += (
                    sign * day_counts[acc, day] * row["hours_per_day"]
                )

    assert set(handover_counts.values()) == {1}
    for move in moves:
        donor_excess, recipient_excess = (
            excess[acc, get_period_key(move)] for acc in (move.from_acc, move.to_acc)
        )
        assert donor_excess >= 0 >= recipient_excess
        assert move.relieves_giver or move.fills_taker
        assert (recipient_excess == 0) == move.fills_taker and (
            donor_excess == 0 or not move.relieves_giver
        )
    assert sum(
        hours == 0 for hours in excess.values()
    ) == full_weeks_before + full_weeks_gained(moves)
    assert tables == "odd_dir" or full_weeks_gained(moves) >= len(moves)
