"""Validate and answer user-entered requests for weekly reports in bulk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.functions.text import integer_text
from crewload.operators.calendar import MONTHS, WEEKS
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_weekly_totals
from crewload.schema import ALLOCATED, IDLE, NOT_FULL

_STATUS_COLUMNS = {"allocated": ALLOCATED, "not_full": NOT_FULL, "idle": IDLE}


def _parse_int(field: str) -> Column:
    return integer_text(F.col(f"{field}_text")).try_cast("int")


def _validation_error(field: str, valid_range: range) -> Column:
    """Return the field's error code, or null if valid. Integer overflow counts as out of range."""
    return (
        F.when(integer_text(F.col(f"{field}_text")).isNull(), f"{field}_not_integer")
        .when(_parse_int(field).between(valid_range[0], valid_range[-1]), None)
        .otherwise(f"{field}_out_of_range")
    )


def answer_requests(requests: DataFrame, staffing: Staffing) -> DataFrame:
    """Return each request's validation ``outcome`` and, if ``ok``, the headcounts for its week."""
    calendar = staffing.calendar
    counts = (
        compute_weekly_totals(staffing)
        .groupBy("period")
        .agg(
            F.count("*").alias("total"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in _STATUS_COLUMNS.items()
            ),
        )
        .select(*calendar.periods.labels(), "total", *_STATUS_COLUMNS)
        .filter(F.col("year") == calendar.require_one_year())
    )
    outcome = F.coalesce(
        _validation_error("month", MONTHS),
        _validation_error("week", WEEKS),
        F.lit("ok"),
    )
    is_valid = F.col("outcome") == "ok"
    validated = requests.withColumn("outcome", outcome).select(
        "request_id",
        "outcome",
        F.when(is_valid, _parse_int("month")).alias("month"),
        F.when(is_valid, _parse_int("week")).alias("week_number"),
    )
    # Safe to broadcast: the counts have one row per period of a single year, at most 60 rows.
    return validated.join(F.broadcast(counts), ["month", "week_number"], "left").select(
        *validated.columns,
        *(
            F.when(is_valid, F.zeroifnull(name)).alias(name)
            for name in ("total", *_STATUS_COLUMNS)
        ),
    )
