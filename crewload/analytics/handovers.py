"""Reassign bookings from overbooked to underbooked employees within each period.

A handover moves a booking's working days in one period from its owner (the giver) to a colleague
(the taker) who has the required job title and works on those days. Moves are accepted only in sets
that bring someone to exactly full allocation. No taker ends up overbooked and no giver underbooked.

Optimal assignment is a bin packing problem, so greedy passes run until one balances no more weeks.
Employees with identical weekly profiles are interchangeable, as are identical offers. Each pass
therefore counts the rows in each equivalence group (``kind``), matches the counts per period and
job title, and resolves employees by their rank within the group. Booking ids are resolved once, at
the end, also by rank. Employee pairs are never enumerated, and the result is independent of
partitioning.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from crewload.analytics import trading
from crewload.functions.dates import WEEKDAYS_PER_WEEK
from crewload.functions.hours import to_hours
from crewload.operators.demand import get_booked_ranges
from crewload.operators.ranges import intersect
from crewload.operators.skew import (
    BlockedWindow,
    salted_join,
    split_by_bloom_filter,
    semi_join,
    anti_join,
)
from crewload.operators.staffing import Staffing
from crewload.operators.supply import compute_availability, with_profile
from crewload.operators.utilization import compute_weekly_totals
from crewload.session import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trading)

_WEEK_KEYS = ["acc", "period"]
_TITLE_KEYS = ["period", "job_title"]
_BOOKING_PROFILE_KEYS = ["job_title", "first_day", "days", "ticks"]
# A giver's offers that match on these columns are interchangeable.
_OFFER_GROUP_KEYS = [*_WEEK_KEYS, *_BOOKING_PROFILE_KEYS, "size"]
_GRADES_SCHEMA = "array<struct<place:int,grade:bigint,count:bigint>>"
_QUOTAS_SCHEMA = (
    "kind bigint, first bigint, count bigint, source bigint, start bigint, taken bigint"
)

# These mitigate skew by spreading a group's rows across tasks. They do not affect the result.
_RANK_BLOCK_BITS = 8
_RANKS_PER_BUCKET = 32
_MAX_OFFERS_RANKED_TOGETHER = 200_000


def _day_of_period(staffing: Staffing, date_column: str) -> Column:
    return F.datediff(date_column, staffing.calendar.periods.first_date())


def _compute_weekly_balances(staffing: Staffing) -> DataFrame:
    """Return over- and underbooked weeks with their ``excess`` ticks, negative if underbooked.

    ``weights`` holds, for each day of the period, how many employee rows make it a working day.
    """
    first_day, last_day = (
        _day_of_period(staffing, bound) for bound in ("first_date", "last_date")
    )
    weights = (
        F.max(
            F.when(F.lit(day).between(first_day, last_day), F.col("tenures")).otherwise(
                0
            )
        )
        for day in range(WEEKDAYS_PER_WEEK)
    )
    weeks = compute_weekly_totals(staffing, F.array(*weights).alias("weights"))
    excess = F.col("ticks") - F.col("working_days") * staffing.calendar.full_day
    unbalanced = weeks.select(*_WEEK_KEYS, "weights", excess.alias("excess")).where(
        "excess != 0"
    )
    return with_profile(unbalanced, staffing.employees, "job_title")


def _offers(staffing: Staffing, balances: DataFrame) -> DataFrame:
    """Return the booking segments whose ``size`` is at most their overbooked owner's excess."""
    calendar = staffing.calendar
    periods = staffing.calendar.periods
    overbooked = balances.where("excess > 0").withColumns(
        {"first_date": periods.first_date(), "last_date": periods.last_date()}
    )
    work_ranges = intersect(
        overbooked, compute_availability(staffing.employees, calendar), ["acc"]
    )
    bookings = staffing.allocations.where("hours_per_day > 0")
    booked_ranges = get_booked_ranges(
        bookings, calendar, "alloc_row_id", "project", "role"
    )
    # The join splits bookings into periods, so each is shuffled once regardless of its length.
    segments = intersect(booked_ranges, work_ranges, ["acc"]).withColumns(
        {
            "first_day": _day_of_period(staffing, "first_date"),
            "days": F.datediff("last_date", "first_date") + 1,
        }
    )
    size_sql = "ticks * aggregate(slice(weights, first_day + 1, days), 0L, (sum, day) -> sum + day)"
    return (
        segments.withColumns(
            {"size": F.expr(size_sql), "job_title": F.coalesce("role", "job_title")}
        )
        .where("size <= excess AND job_title IS NOT NULL")
        .drop("role", "weights", "excess")
    )


def _add_cumulative_offset(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: Column, name: str
) -> DataFrame:
    """Add the sum of ``count`` over preceding rows per key, ordered by a hash of ``order_by``."""
    sort_hash = F.xxhash64(order_by)
    block = F.shiftright(sort_hash, 64 - _RANK_BLOCK_BITS)
    return BlockedWindow(keys, block, [sort_hash, order_by]).sum_before(
        rows, count, name
    )


def _join_ranks_to_ranges(ranks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each ``rank`` to the ranges ``[first, first + count)`` of its ``kind`` containing it."""
    first_bucket, last_bucket = (
        f"({bound}) DIV {_RANKS_PER_BUCKET}" for bound in ("first", "first + count - 1")
    )
    bucketed_ranges = ranges.withColumn(
        "bucket", F.expr(f"explode(sequence({first_bucket}, {last_bucket}))")
    )
    bucketed_ranks = ranks.withColumn("bucket", F.expr(f"rank DIV {_RANKS_PER_BUCKET}"))
    return bucketed_ranks.join(bucketed_ranges, ["kind", "bucket"]).where(
        "rank >= first AND rank < first + count"
    )


def _filter_assignable_offers(offer_groups: DataFrame, takers: DataFrame) -> DataFrame:
    """Keep offer groups for which some taker has the job title, working days and free capacity."""

    def max_daily_ticks(start: int, stop: int) -> Column:
        weights = [f"weights[{day}]" for day in range(start, stop)]
        works_all_days = " AND ".join(f"{weight} > 0" for weight in weights)
        return F.expr(
            f"max(IF({works_all_days}, -excess DIV ({' + '.join(weights)}), 0))"
        )

    limits_by_start_day = (
        F.array(
            *(
                max_daily_ticks(start, stop)
                for stop in range(start + 1, WEEKDAYS_PER_WEEK + 1)
            )
        )
        for start in range(WEEKDAYS_PER_WEEK)
    )
    capacities = takers.groupBy(*_TITLE_KEYS).agg(
        F.array(*limits_by_start_day).alias("most")
    )
    return salted_join(offer_groups, capacities, _TITLE_KEYS).where(
        "ticks <= most[first_day][days - 1]"
    )


def _build_graded_offers(offer_groups: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the offers each giver can release, with their ``grade`` and group key ``kind``."""
    return_type = DataType.fromDDL(_GRADES_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def grade_offers_udf(
        excess: pa.Array, sizes: pa.Array, counts: pa.Array
    ) -> pa.Array:
        givers = zip(excess.tolist(), sizes.tolist(), counts.tolist(), strict=True)
        return pa.array(
            [list(trading.grade_offers(*giver)) for giver in givers], arrow_type
        )

    sorted_offers = F.sort_array(
        F.collect_list(F.struct(*_BOOKING_PROFILE_KEYS, "size", "count"))
    ).alias("held")
    return (
        offer_groups.groupBy(*_WEEK_KEYS)
        .agg(sorted_offers)
        .join(balances.where("excess > 0"), _WEEK_KEYS)
        .select(
            *_WEEK_KEYS,
            "excess",
            "held",
            F.inline(grade_offers_udf("excess", "held.size", "held.count")),
        )
        .select(
            *_WEEK_KEYS,
            *(
                F.get("held", "place")[name].alias(name)
                for name in (*_BOOKING_PROFILE_KEYS, "size")
            ),
            "excess",
            "grade",
            "count",
        )
        .withColumn("kind", F.xxhash64("period", *_BOOKING_PROFILE_KEYS, "grade"))
    )


def _quotas(offers: DataFrame, takers: DataFrame) -> DataFrame:
    """Compute quotas that map rank ranges of taker groups to rank ranges of offer groups."""
    schema = DataType.fromDDL(_QUOTAS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def match_groups(groups: pa.Table) -> pa.Table:
        supply, demand = [], []
        for row in groups.to_pylist():
            kind_and_count = row["kind"], row["count"]
            if row["weights"]:
                demand.append(
                    trading.RecipientGroup(
                        *kind_and_count, tuple(row["weights"]), -row["excess"]
                    )
                )
            else:
                days = slice(row["first_day"], row["first_day"] + row["days"])
                supply.append(
                    trading.OfferGroup(
                        *kind_and_count, days, row["ticks"], row["grade"]
                    )
                )
        return pa.Table.from_pylist(
            list(trading.HandoverMatcher(supply, demand).quotas()), arrow_schema
        )

    offer_counts = offers.groupBy(
        "kind", "period", *_BOOKING_PROFILE_KEYS, "grade"
    ).agg(F.sum("count").alias("count"))
    taker_counts = takers.groupBy("kind", *_TITLE_KEYS, "weights", "excess").count()
    group_counts = offer_counts.unionByName(taker_counts, allowMissingColumns=True)
    return group_counts.groupBy(*_TITLE_KEYS).applyInArrow(match_groups, schema)


def _build_proposals(offers: DataFrame, takers: DataFrame) -> DataFrame:
    """Expand the quotas to one row per assigned offer, with its group and taker ``to_acc``."""
    quotas = materialize(_quotas(offers, takers), "quotas")
    matched_takers = semi_join(
        takers.select("kind", "acc", "excess"), quotas.select("kind").distinct()
    )
    offer_ranges = _add_cumulative_offset(
        offers, ["kind"], "acc", F.col("count"), "first"
    )
    ranked_takers = _add_cumulative_offset(
        matched_takers, ["kind"], "acc", F.lit(1), "rank"
    )
    assignments = _join_ranks_to_ranges(ranked_takers, quotas).selectExpr(
        "acc AS to_acc",
        "-excess AS room",
        "taken",
        "source AS kind",
        "start + rank - first AS rank",
    )
    return _join_ranks_to_ranges(assignments, offer_ranges).drop(
        "bucket", "first", "count"
    )


def _filter_accepted_proposals(proposals: DataFrame) -> DataFrame:
    """Keep proposals that fit the giver's excess and leave the giver or taker fully allocated.

    Alternative offers can push a giver's total above their excess. In that case all alternatives
    are rejected, unless one outranks every other proposal and the regular offers would not clear
    the excess; then only that alternative is kept.
    """
    is_regular = F.col("grade") < trading.ALTERNATIVE
    priority = F.struct(
        F.expr("taken = room AS fills"), is_regular.alias("regular"), "kind", "rank"
    )
    giver_totals = proposals.groupBy(*_WEEK_KEYS).agg(
        F.sum("size").alias("asked"),
        F.sum(F.when(is_regular, F.col("size")).otherwise(0)).alias("asked_regular"),
        F.max(priority).alias("best"),
    )
    fits_excess = (
        F.when(F.expr("asked <= excess"), True)
        .when(F.expr("asked_regular = excess OR best.regular"), is_regular)
        .otherwise(priority == F.col("best"))
    )
    return (
        salted_join(proposals, giver_totals, _WEEK_KEYS)
        .where(fits_excess)
        .withColumn(
            "received", F.sum("taken").over(Window.partitionBy("to_acc", "period"))
        )
        .where("received = room OR excess IN (asked, asked_regular)")
        .select(*_OFFER_GROUP_KEYS, "to_acc", "taken")
    )


def _update_balances(moves: DataFrame, balances: DataFrame) -> DataFrame:
    """Apply ``moves`` to the balances and return the weeks that are still over- or underbooked."""
    deltas = (
        moves.selectExpr(
            "period", "stack(2, acc, -size, to_acc, taken) AS (acc, ticks)"
        )
        .groupBy(*_WEEK_KEYS)
        .agg(F.sum("ticks").alias("shift"))
    )
    return (
        balances.join(deltas, _WEEK_KEYS, "left")
        .withColumn("excess", F.expr("excess + coalesce(shift, 0)"))
        .where("excess != 0")
        .drop("shift")
    )


def _run_matching_passes(
    balances: DataFrame, offer_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match each period until a pass yields no moves. Return all moves and the final balances."""
    moves_by_pass, active_weeks = [], balances
    while True:
        group_key = F.xxhash64(*_TITLE_KEYS, "weights", "excess")
        takers = active_weeks.where("excess < 0 AND job_title IS NOT NULL").withColumn(
            "kind", group_key
        )
        offers = materialize(
            _build_graded_offers(
                _filter_assignable_offers(offer_groups, takers), active_weeks
            ),
            "offers",
        )
        proposals = materialize(_build_proposals(offers, takers), "proposals")
        moves_by_pass.append(
            moves := materialize(_filter_accepted_proposals(proposals), "handovers")
        )
        # Safe to collect: there is at most one row per calendar period.
        active_periods = [
            row.period for row in moves.select("period").distinct().collect()
        ]
        if not active_periods:
            return reduce(DataFrame.union, moves_by_pass), balances
        balances = materialize(_update_balances(moves, balances), "balances")
        active_weeks = balances.where(F.col("period").isin(active_periods))
        offer_groups = (
            offers.select(*_OFFER_GROUP_KEYS, "count")
            .union(moves.select(*_OFFER_GROUP_KEYS, F.lit(-1)))
            .groupBy(*_OFFER_GROUP_KEYS)
            .agg(F.sum("count").alias("count"))
            .where("count > 0")
        )


def _add_outcome_flags(moves: DataFrame, balances: DataFrame) -> DataFrame:
    """Flag whether each move's giver and taker end up fully allocated."""
    sides = (
        ("acc", "excess > 0", "relieves_giver"),
        ("to_acc", "excess < 0", "fills_taker"),
    )
    for account_column, is_unbalanced, flag_column in sides:
        weeks = balances.where(is_unbalanced).selectExpr(
            f"acc AS {account_column}", "period"
        )
        maybe_unbalanced, balanced = split_by_bloom_filter(moves, weeks, weeks.count())
        checked = salted_join(
            maybe_unbalanced,
            weeks.withColumn(flag_column, F.lit(False)),
            weeks.columns,
            "left",
        )
        flagged = checked.unionByName(balanced, allowMissingColumns=True).fillna(
            {flag_column: True}
        )
        moves = materialize(flagged, "handovers")
    return moves


def _join_moves_to_offers(
    moves: DataFrame, offers: DataFrame, offer_groups: DataFrame
) -> DataFrame:
    """Join each move to the offer with the same rank in its offer group.

    Ranking and pairing share one shuffle. Only groups too large for one task are ranked in blocks.
    """
    hot_keys = offer_groups.where(F.col("count") > _MAX_OFFERS_RANKED_TOGETHER).select(
        *_OFFER_GROUP_KEYS
    )
    num_hot_keys = hot_keys.count()
    id_columns = ("to_acc", "alloc_row_id")
    combined = moves.unionByName(offers, allowMissingColumns=True)
    # xxhash64 skips nulls, so each side is ordered the same way as in ``_add_cumulative_offset``.
    rank_window = Window.partitionBy(*_OFFER_GROUP_KEYS, F.isnull("to_acc")).orderBy(
        F.xxhash64(*id_columns), *id_columns
    )
    paired = (
        anti_join(combined, hot_keys, num_hot_keys)
        .repartition(*_OFFER_GROUP_KEYS)
        .withColumn("rank", F.row_number().over(rank_window))
        .groupBy(*_OFFER_GROUP_KEYS, "rank")
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in _OFFER_GROUP_KEYS
            )
        )
        .where("to_acc IS NOT NULL")
    )
    if not num_hot_keys:
        return paired
    ranked_moves, ranked_offers = (
        _add_cumulative_offset(
            semi_join(df, hot_keys, num_hot_keys),
            _OFFER_GROUP_KEYS,
            id_column,
            F.lit(1),
            "rank",
        )
        for df, id_column in zip((moves, offers), id_columns, strict=True)
    )
    return paired.unionByName(
        ranked_moves.join(ranked_offers, [*_OFFER_GROUP_KEYS, "rank"])
    )


def propose_handovers(staffing: Staffing) -> DataFrame:
    """Propose handovers; ``relieves_giver`` and ``fills_taker`` flag who ends fully allocated."""
    balances = materialize(_compute_weekly_balances(staffing), "balances")
    offers = materialize(_offers(staffing, balances), "offers")
    offer_groups = materialize(offers.groupBy(*_OFFER_GROUP_KEYS).count(), "holdings")
    moves = _add_outcome_flags(*_run_matching_passes(balances, offer_groups))
    handovers = _join_moves_to_offers(moves, offers, offer_groups).withColumnRenamed(
        "acc", "from_acc"
    )
    return handovers.select(
        *staffing.calendar.periods.labels(),
        "alloc_row_id",
        "project",
        "job_title",
        "first_date",
        "last_date",
        to_hours(F.col("ticks") * F.col("days")).alias("hours"),
        "from_acc",
        "to_acc",
        "relieves_giver",
        "fills_taker",
    )
