"""Predict the probability that an account is idle in a period, based on earlier periods.

Weekly rows are grouped into cells by features of the account's recent history. Each cell's training
idle rate is shrunk towards that of a coarser cell, which is in turn shrunk towards 0.5. The model
is count-based, so it trains in one pass and is deterministic under any partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_weekly_totals
from crewload.schema import IDLE
from crewload.session import materialize

_COARSE_FEATURES = ["last_status", "starts_midweek"]
_FINE_FEATURES = [
    *_COARSE_FEATURES,
    "earlier_status",
    "back_from_absence",
    "idle_habit",
]
_HABIT_BUCKETS = 5

# Weight of the prior (the coarser estimate), as a number of rows in the cell.
_PRIOR_ROWS = 20


def _build_features(staffing: Staffing) -> DataFrame:
    account_window = Window.partitionBy("acc").orderBy("period")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    is_idle = F.col("status") == IDLE
    return compute_weekly_totals(staffing).select(
        "acc",
        "period",
        is_idle.alias("is_idle"),
        F.lag("status").over(account_window).alias("last_status"),
        (F.weekday(staffing.calendar.periods.first_date()) > 0).alias("starts_midweek"),
        F.lag("status", 2).over(account_window).alias("earlier_status"),
        (F.col("period") - F.lag("period").over(account_window) > 1).alias(
            "back_from_absence"
        ),
        F.ceil(F.avg(is_idle.cast("int")).over(history_window) * _HABIT_BUCKETS).alias(
            "idle_habit"
        ),
    )


def _smoothed_rate(idle_count: Column, row_count: Column, prior: Column) -> Column:
    return (idle_count + prior * _PRIOR_ROWS) / (row_count + _PRIOR_ROWS)


def predict_idleness(staffing: Staffing, predict_from: date) -> DataFrame:
    """Train on the periods before ``predict_from`` and predict each weekly row from then on."""
    periods = staffing.calendar.periods
    is_training = F.col("period") < periods.count_before(predict_from)
    features = materialize(_build_features(staffing), "features")
    cell_counts = features.groupBy(*_FINE_FEATURES).agg(
        F.count_if(is_training & F.col("is_idle")).alias("idle"),
        F.count_if(is_training).alias("rows"),
    )
    estimate = F.lit(0.5)
    for feature_cols in (_COARSE_FEATURES, _FINE_FEATURES):
        window = Window.partitionBy(*feature_cols)
        estimate = _smoothed_rate(
            F.sum("idle").over(window), F.sum("rows").over(window), estimate
        )
    # Safe to broadcast: there are at most 4 x 2 x 4 x 3 x 7 cells, regardless of data size.
    model = cell_counts.select(
        F.struct(*_FINE_FEATURES).alias("cell"), estimate.alias("idle_probability")
    )
    return (
        features.filter(~is_training)
        .withColumn("cell", F.struct(*_FINE_FEATURES))
        .join(F.broadcast(model), "cell")
        .select("acc", *periods.labels(), "idle_probability", "is_idle")
    )
