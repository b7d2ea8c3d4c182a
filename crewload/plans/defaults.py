"""Default job parameters."""

from datetime import date

from crewload.operators.calendar import YEAR_2023, Calendar

# The report week: 6 to 10 March 2023.
MONTH = 3
WEEK_NUMBER = 2
WEEK = YEAR_2023.week(MONTH, WEEK_NUMBER)

SEVERAL_YEARS = Calendar(date(2022, 10, 12), date(2024, 12, 31))
SEARCH_DATES = Calendar(date(2023, 4, 3), date(2023, 4, 14))

# Models are trained on the first three quarters and evaluated on the fourth.
TRAINING = Calendar(date(2023, 1, 1), date(2023, 9, 30))
PREDICT_FROM = date(2023, 10, 1)
HOURS_HELD_OUT_FROM = date(2024, 1, 1)

# Number of batches used to ingest a stored feed.
BATCHES = 3

# Path patterns for the two workbook types; * matches any text.
WORKBOOK_PATTERNS = {"members": "*/members*.xlsx", "allocations": "*/allocations*.xlsx"}
