"""K-means clustering of accounts by their share of idle, underbooked, full and overbooked weeks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_weekly_totals
from crewload.session import materialize

SHARE_COLUMNS = ("idle_share", "under_share", "full_share", "over_share")

# The calendar bounds the number of distinct shares, so a fixed partition count suits any input.
# It also makes the seeded k-means initialization reproducible.
_TRAINING_PARTITIONS = 4


def _compute_shares(staffing: Staffing) -> DataFrame:
    capacity = f"working_days * {staffing.calendar.full_day}"
    conditions = (
        "ticks = 0",
        f"ticks != 0 AND ticks < {capacity}",
        f"ticks = {capacity}",
        f"ticks > {capacity}",
    )
    shares = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
    )
    return compute_weekly_totals(staffing).groupBy("acc").agg(*shares)


def _fit_centroids(shares: DataFrame, count: int, seed: int) -> list[list[float]]:
    """Cluster the distinct points, each weighted by its number of people."""
    points = shares.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("people"))
    sample = points.select(*SHARE_COLUMNS).take(count + 1)
    if len(sample) <= count:
        return sorted(map(list, sample))
    training = (
        points.repartition(_TRAINING_PARTITIONS, *SHARE_COLUMNS)
        .sortWithinPartitions(*SHARE_COLUMNS)
        .select(array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "people")
    )
    model = KMeans(k=count, weightCol="people", seed=seed, maxIter=100, tol=1e-6).fit(
        training
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {mean!r}D, 2)"
            for name, mean in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    squared_distances = F.expr(
        f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def assign_profiles(staffing: Staffing, count: int = 5, seed: int = 0) -> DataFrame:
    """Return each account's four shares and its ``profile``, numbered from least to most idle."""
    shares = materialize(_compute_shares(staffing), "shares")
    return shares.withColumn(
        "profile", _nearest_centroid(_fit_centroids(shares, count, seed))
    )


def describe_profiles(assignments: DataFrame) -> DataFrame:
    """Return the mean shares and headcount of each profile."""
    means = (F.avg(name).alias(name) for name in SHARE_COLUMNS)
    return assignments.groupBy("profile").agg(*means, F.count("*").alias("people"))
