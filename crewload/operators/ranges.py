"""Operators on date ranges: rows with an inclusive ``first_date`` and ``last_date``.

Jobs work on ranges for as long as possible and explode to daily rows only for output, so cost
scales with the row count rather than the length of tenures and bookings. Every window here runs
after an aggregation by key and date, so each window partition has at most one row per date, even
for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import next_weekday, previous_weekday
from crewload.operators.skew import find_hot_keys, salted_join, repartition_for_explode

RANGE_COLUMNS = ("first_date", "last_date")

# Row frame for running totals. The default range frame is slower because it checks for ties.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def explode_dates(
    ranges: DataFrame, start_col: str = "first_date", end_col: str = "last_date"
) -> DataFrame:
    """Explode ranges into one row per ``date``, dropping those inverted or with a null bound."""
    offsets_expr = f"explode(IF({start_col} <= {end_col}, sequence(0, datediff({end_col}, {start_col})), NULL))"
    exploded = ranges.withColumn("date", F.expr(offsets_expr))
    return exploded.withColumn("date", F.expr(f"date_add({start_col}, date)"))


def trim_weekends(ranges: DataFrame) -> DataFrame:
    """Trim ranges to start and end on weekdays, dropping those that contain no weekday."""
    bounds = {
        "first_date": next_weekday("first_date"),
        "last_date": previous_weekday("last_date"),
    }
    return ranges.withColumns(bounds).filter("first_date <= last_date")


def steps(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weekdays_only: bool = False,
) -> DataFrame:
    """Compute the deltas in the sums of ``measures`` per key and ``first_date``.

    A range adds its measures on its first date and subtracts them after its last. Deltas are
    partially aggregated by date before the shuffle. They are additive: the deltas of two tables
    sum to those of their union.
    """
    step_date = next_weekday("step") if weekdays_only else F.col("step")
    return (
        ranges.selectExpr("*", "explode(array(1, -1)) AS sign")
        .selectExpr("*", "IF(sign = 1, first_date, date_add(last_date, 1)) AS step")
        .groupBy(*keys, step_date.alias("first_date"))
        .agg(
            *(F.expr(f"sum(sign * coalesce({name}, 0)) AS {name}") for name in measures)
        )
        .filter(" OR ".join(f"{name} != 0" for name in measures))
    )


def accumulate_deltas(
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weekdays_only: bool = False,
    will_grow: bool = False,
    expected_rows: int = 0,
) -> DataFrame:
    """Return the segments between consecutive deltas from :func:`steps`, with running totals.

    If ``will_grow`` is set, repartition so there are enough tasks to explode to ``expected_rows``.
    """
    if will_grow:
        deltas = repartition_for_explode(deltas, *keys, expected_rows=expected_rows)
    window = Window.partitionBy(*keys).orderBy("first_date")
    last_date = F.date_sub(F.lead("first_date").over(window), 1)
    totals = (
        F.sum(name).over(window.rowsBetween(*CUMULATIVE_FRAME)).alias(name)
        for name in measures
    )
    running_totals = deltas.select(
        *keys, "first_date", last_date.alias("last_date"), *totals
    )
    segments = running_totals.filter("last_date IS NOT NULL")
    if weekdays_only:
        return segments.withColumn("last_date", previous_weekday("last_date"))
    return segments


def sweep(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weekdays_only: bool = False,
    will_grow: bool = False,
) -> DataFrame:
    """Sum each key's overlapping ranges into disjoint segments with constant totals (sweep line).

    Gaps between ranges become segments with zero totals. With ``weekdays_only``, weekends do not
    split a segment, and segments start and end on weekdays. Set ``will_grow`` if the segments will
    be exploded into many more rows.
    """
    deltas = steps(ranges, keys, measures, weekdays_only)
    return accumulate_deltas(deltas, keys, measures, weekdays_only, will_grow)


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], over_weekends: bool = False
) -> DataFrame:
    """Merge each key's overlapping and adjacent ranges; ``parts`` counts the ranges merged.

    With ``over_weekends``, ranges separated only by weekend days are also merged.
    """
    window = Window.partitionBy(*keys).orderBy("first_date")
    previous_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_date = F.date_add(previous_max_end, 1)
    after_gap = F.col("first_date") > (
        next_weekday(next_date) if over_weekends else next_date
    )
    return (
        ranges.groupBy(*keys, "first_date")
        .agg(F.max("last_date").alias("last_date"), F.count("*").alias("parts"))
        .withColumn("after_gap", after_gap)
        .withColumn(
            "run", F.count_if("after_gap").over(window.rowsBetween(*CUMULATIVE_FRAME))
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("parts").alias("parts"),
        )
        .drop("run")
    )


def intersect(ranges: DataFrame, timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Intersect ``ranges`` with the segments of ``timeline``, adding each segment's columns.

    A key's segments must be disjoint, so that the number of dates bounds the fan-out of the join.
    """
    segments = timeline.withColumnsRenamed(
        {"first_date": "_first", "last_date": "_last"}
    )
    overlap_bounds = {
        "first_date": F.expr("greatest(first_date, _first)"),
        "last_date": F.expr("least(last_date, _last)"),
    }
    return (
        salted_join(ranges, segments, keys, hot=find_hot_keys(ranges, keys))
        .filter("first_date <= _last AND _first <= last_date")
        .withColumns(overlap_bounds)
        .drop("_first", "_last")
    )
