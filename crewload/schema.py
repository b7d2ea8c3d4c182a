"""Table schemas, sheet headers and report labels."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

HOURS_TYPE = DecimalType(12, 4)

# Columns that identify a reporting week.
PERIOD_COLUMNS = ("year", "month", "week_number")

# Report labels. Summary rows and sheets appear in this order.
SUMMARY = "Summary"
TOTAL = "Total Employees"
ALLOCATED = "Allocated"
NOT_FULL = "Not full Allocated"
IDLE = "IDLE"
STATUSES = (ALLOCATED, NOT_FULL, IDLE)
SUMMARY_TYPES = (TOTAL, *STATUSES)
SHEETS = (SUMMARY, *STATUSES)

# Mappings from spreadsheet headers to table column names.
MEMBER_HEADERS = {
    "Name": "name",
    "Acc": "acc",
    "Branch": "branch",
    "Job Title": "job_title",
    "In SDU From": "unit_from",
    "In SDU To": "unit_to",
    "Off Type": "off_type",
    "Off From": "off_from",
    "Off To": "off_to",
}
ALLOCATION_HEADERS = {
    "Username": "username",
    "Project": "project",
    "From Date": "from_date",
    "To Date": "to_date",
    "Hours / Day": "hours_per_day",
    "Role": "role",
    "Name": "alloc_name",
    "Note": "note",
}
OPTIONAL_ALLOCATION_HEADERS = ("Project", "Role", "Name", "Note")

EMPLOYEES = (
    StructType()
    .add("emp_row_id", LongType())
    .add("name", StringType())
    .add("acc", StringType())
    .add("branch", StringType())
    .add("job_title", StringType())
    .add("unit_from", DateType())
    .add("unit_to", DateType())
    .add("off_type", StringType())
    .add("off_from", DateType())
    .add("off_to", DateType())
)

ALLOCATIONS = (
    StructType()
    .add("alloc_row_id", LongType())
    .add("username", StringType())
    .add("project", StringType())
    .add("from_date", DateType())
    .add("to_date", DateType())
    .add("hours_per_day", HOURS_TYPE)
    .add("role", StringType())
    .add("name", StringType())
    .add("note", StringType())
)
OPTIONAL_ALLOCATION_COLUMNS = ("project", "role", "name", "note")


def _change_feed_schema(table_schema: StructType) -> StructType:
    """Build a change feed schema: change and row IDs, operation, timestamps and full post-image."""
    row_id_field, *value_fields = table_schema.fields
    metadata_schema = (
        StructType()
        .add("change_id", LongType())
        .add(row_id_field)
        .add("op", StringType())
        .add("changed_at", TimestampNTZType())
        .add("received_at", TimestampNTZType())
    )
    return StructType([*metadata_schema.fields, *value_fields])


EMPLOYEE_CHANGES = _change_feed_schema(EMPLOYEES)
ALLOCATION_CHANGES = _change_feed_schema(ALLOCATIONS)

WORKBOOKS = (
    StructType()
    .add("file_path", StringType())
    .add("org_unit", StringType())
    .add("kind", StringType())
    .add("modified_at", TimestampNTZType())
    .add("content", BinaryType())
)

EXPORT_LINES = (
    StructType()
    .add("file_path", StringType())
    .add("line_no", IntegerType())
    .add("line", StringType())
)

REPORT_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("requested_at", TimestampNTZType())
    .add("month_text", StringType())
    .add("week_text", StringType())
)

WORK_ORDERS = (
    StructType()
    .add("work_order_id", LongType())
    .add("alloc_row_id", LongType())
    .add("from_date", DateType())
    .add("to_date", DateType())
    .add("hours_per_day", HOURS_TYPE)
)

TABLES = {
    "employees": EMPLOYEES,
    "allocations": ALLOCATIONS,
    "employee_changes": EMPLOYEE_CHANGES,
    "allocation_changes": ALLOCATION_CHANGES,
    "workbooks": WORKBOOKS,
    "export_lines": EXPORT_LINES,
    "report_requests": REPORT_REQUESTS,
    "work_orders": WORK_ORDERS,
}


class InputError(ValueError):
    """Raised when an input has a missing column, a column type mismatch or an invalid row."""
