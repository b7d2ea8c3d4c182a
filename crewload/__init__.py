"""Workforce allocation analytics on Spark: who is fully booked, who is not, and who is idle."""

from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.staffing import Staffing
from crewload.session import build_session

__all__ = ["YEAR_2023", "Calendar", "Staffing", "build_session"]
