"""Imputation of missing booking hours, and anomaly scores for booking hours and length."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import day_count
from crewload.operators.demand import filter_valid_bookings
from crewload.operators.ranges import RANGE_COLUMNS
from crewload.operators.skew import find_hot_keys, salted_join
from crewload.session import materialize

# Cap on the count of bookings with the same dates; higher counts say little more about their hours.
_MAX_SHARE_COUNT = 4
_MIN_OWN_EXAMPLES = 3

# Low hours are normal but zero hours are not, so this offset separates the two.
_ZERO_GAP = 2
# With a square root alone, weekly hours entered as daily hours would be close to a long day.
_OVERTIME_DAYS = "greatest(hours_per_day / 8D - 1, 0)"
# Variance-stabilizing transforms for hours and length, and a standard deviation floor for each.
_FEATURES = {
    "hours": f"signum(hours_per_day) * ({_ZERO_GAP} + sqrt(abs(hours_per_day)) + {_OVERTIME_DAYS})",
    "length": "ln(days)",
}
_MIN_STDDEV = {"hours": 0.1, "length": 0.2}
_PEER_COLUMNS = ("username", "project")
# Weight of the global prior, as a number of rows in a person's or project's peer group.
_PRIOR_ROWS = 5
# Features are rounded to integer hundredths so floating-point sums do not depend on row order.
_RESOLUTION = 100
_OUTLIER_STDDEVS = 3


def estimate_hours(
    allocations: DataFrame, held_out_from: date, full_day_hours: float = 8
) -> DataFrame:
    """Impute missing hours, and estimate bookings from ``held_out_from`` on as a holdout set.

    A person's bookings with the same dates usually split a day between them, so the estimate is
    the person's median for that number of bookings. With too few examples it falls back to the
    global median, then to an even split of a full day. Medians are computed from value counts.
    """
    bookings = filter_valid_bookings(allocations).select(
        "alloc_row_id", "username", "hours_per_day", *RANGE_COLUMNS
    )
    group_keys = ["username", *RANGE_COLUMNS]
    is_training = F.expr(
        f"hours_per_day IS NOT NULL AND first_date < DATE '{held_out_from}'"
    )
    known_hours = F.when(
        is_training, F.expr("CAST(least(greatest(hours_per_day, 0), 24) AS DOUBLE)")
    )
    share_count = F.least(
        F.sum("rows").over(Window.partitionBy(*group_keys)), F.lit(_MAX_SHARE_COUNT)
    )
    counts = materialize(
        bookings.groupBy(*group_keys, known_hours.alias("hours"))
        .agg(F.count("*").alias("rows"))
        .withColumn("shares", share_count),
        "tallies",
    )
    examples = counts.filter("hours IS NOT NULL")
    median = F.percentile("hours", 0.5, F.col("rows"))
    user_medians = (
        examples.groupBy("username", "shares")
        .agg(median.alias("own"), F.sum("rows").alias("examples"))
        .filter(F.col("examples") >= _MIN_OWN_EXAMPLES)
    )
    # One row per share count, so this is small enough to broadcast.
    global_medians = examples.groupBy("shares").agg(median.alias("usual"))
    target_groups = counts.filter("hours IS NULL").join(
        user_medians, ["username", "shares"], "left"
    )
    targets = bookings.filter(~is_training)
    return (
        salted_join(
            targets, target_groups, group_keys, hot=find_hot_keys(targets, group_keys)
        )
        .join(F.broadcast(global_medians), "shares", "left")
        .selectExpr(
            "alloc_row_id",
            "username",
            "IF(hours_per_day IS NULL, 'missing', 'held_out') AS kind",
            "hours_per_day",
            f"coalesce(own, usual, {full_day_hours}D / shares) AS estimated_hours",
        )
    )


def _peer_z_score(feature: str, peer_col: str, mean: float, variance: float) -> Column:
    """Return a booking's absolute leave-one-out z-score within its person or project group."""
    clipped = F.col(f"{feature}_clipped")
    count = F.col(f"{peer_col}_{feature}.rows") - 1 + _PRIOR_ROWS
    peer_mean = (
        F.col(f"{peer_col}_{feature}.total") - clipped + _PRIOR_ROWS * mean
    ) / count
    sum_sq = (
        F.col(f"{peer_col}_{feature}.squares")
        - clipped * clipped
        + _PRIOR_ROWS * (variance + mean**2)
    )
    min_variance = (_MIN_STDDEV[feature] * _RESOLUTION) ** 2
    stddev = F.sqrt(
        F.greatest(sum_sq / count - peer_mean * peer_mean, F.lit(min_variance))
    )
    return F.abs(F.col(feature) - peer_mean) / stddev


def _moments(value: str) -> Column:
    return F.expr(
        f"struct(count({value}) AS rows, sum({value}) AS total, sum({value} * {value}) AS squares)"
    )


def score_bookings(allocations: DataFrame) -> DataFrame:
    """Score how anomalous each booking's hours and length are for its person and project.

    Each feature's score is an absolute z-score averaged over the person and project groups; above
    about 4, a data entry error is likely. A booking is excluded from its own peer group, and
    outliers are clipped before computing peer statistics so that they cannot mask each other.
    """
    features = (
        f"rint({expr} * {_RESOLUTION}) AS {name}" for name, expr in _FEATURES.items()
    )
    bookings = (
        filter_valid_bookings(allocations)
        .select(
            "alloc_row_id", *_PEER_COLUMNS, "hours_per_day", day_count().alias("days")
        )
        .selectExpr("*", *features)
    )
    priors = {}
    for name, moments in zip(
        _FEATURES, bookings.agg(*map(_moments, _FEATURES)).first(), strict=True
    ):
        count = moments.rows or 1
        mean = (moments.total or 0) / count
        variance = max((moments.squares or 0) / count - mean**2, 0)
        low, high = (
            round(mean + sign * _OUTLIER_STDDEVS * variance**0.5) for sign in (-1, 1)
        )
        clipped = f"IF({name} IS NULL, NULL, least(greatest({name}, {low}), {high}))"
        bookings = bookings.withColumn(f"{name}_clipped", F.expr(clipped))
        priors[name] = mean, variance
    enriched = bookings
    for peer_col in _PEER_COLUMNS:
        peer_stats = (
            _moments(f"{name}_clipped").alias(f"{peer_col}_{name}")
            for name in _FEATURES
        )
        hot_keys = find_hot_keys(bookings, [peer_col])
        enriched = salted_join(
            enriched,
            bookings.groupBy(peer_col).agg(*peer_stats),
            [peer_col],
            hot=hot_keys,
        )
    scores = (
        (
            sum(
                _peer_z_score(name, peer_col, *priors[name])
                for peer_col in _PEER_COLUMNS
            )
            / len(_PEER_COLUMNS)
        ).alias(f"{name}_score")
        for name in _FEATURES
    )
    return enriched.select(
        "alloc_row_id", *_PEER_COLUMNS, "hours_per_day", "days", *scores
    ).selectExpr(
        "*",
        "greatest(hours_score, length_score) AS score",
        "IF(hours_score >= length_score, 'hours', 'length') AS reason",
    )


def evaluate_scores(
    scores: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = (2, 3, 4, 5, 6, 8),
) -> DataFrame:
    """Compute the ``flagged`` count, ``precision`` and ``recall`` at each ``threshold``.

    ``labels`` holds the ``mistyped`` ground truth for some bookings, based on their work orders.
    ``precision`` and ``recall`` cover bookings with both a label and a score, and are null if the
    denominator is zero. Bookings with missing or inverted dates have no score; validation reports
    them.
    """
    mistyped = F.col("mistyped")

    def compute_metrics(threshold: float) -> Column:
        flagged = F.col("score") >= threshold
        true_positives = F.count_if(flagged & mistyped)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(flagged).alias("flagged"),
            F.try_divide(
                true_positives, F.count_if(flagged & mistyped.isNotNull())
            ).alias("precision"),
            F.try_divide(true_positives, F.count_if(mistyped)).alias("recall"),
        )

    labelled = scores.join(
        labels.select("alloc_row_id", "mistyped"), "alloc_row_id", "left"
    )
    return labelled.agg(
        F.array(*map(compute_metrics, thresholds)).alias("curve")
    ).select(F.inline("curve"))
