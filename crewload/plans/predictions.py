"""Machine learning jobs. Results are deterministic for a given input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewload.models.booking_hours import estimate_hours, score_bookings
from crewload.models.forecast import forecast_title_hours
from crewload.models.idle_risk import predict_idleness
from crewload.models.profiles import assign_profiles, describe_profiles
from crewload.models.recommendations import recommend_projects
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.plans.defaults import HOURS_HELD_OUT_FROM, PREDICT_FROM, TRAINING
from crewload.session import new_working_folder
from crewload.sources.tables import read_staffing, read_table, write_parquet


def idle_risk_model(
    spark: SparkSession,
    data_dir: str,
    predict_from: date = PREDICT_FROM,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Predict idle probability per employee and held-out week, alongside the actual outcome."""
    return predict_idleness(read_staffing(spark, data_dir, calendar), predict_from)


def job_title_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    predict_from: date = PREDICT_FROM,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Forecast weekly booked hours per job title, alongside the actuals."""
    return forecast_title_hours(read_staffing(spark, data_dir, calendar), predict_from)


def utilization_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Cluster employees into five utilization profiles and write each cluster's means and size."""
    output = output or new_working_folder(spark, "utilization-profiles")
    assignments = assign_profiles(read_staffing(spark, data_dir, calendar))
    write_parquet(describe_profiles(assignments), f"{output}/profiles")
    return assignments


def project_recommendations(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRAINING
) -> DataFrame:
    """Recommend five new projects per employee based on staffing history."""
    return recommend_projects(read_staffing(spark, data_dir, calendar))


def missing_hours_estimates(
    spark: SparkSession, data_dir: str, held_out_from: date = HOURS_HELD_OUT_FROM
) -> DataFrame:
    """Impute missing daily booking hours, and predict held-out values for validation."""
    return estimate_hours(read_table(spark, data_dir, "allocations"), held_out_from)


def unusual_booking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each booking's hours and duration are for its employee and project."""
    return score_bookings(read_table(spark, data_dir, "allocations"))
