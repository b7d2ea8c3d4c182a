"""Map source columns in any order to a typed schema, for both workbooks and CSV exports.

Both readers produce rows with the file's ``header`` and the row's ``fields`` as string arrays.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from crewload import schema
from crewload.operators.calendar import Calendar
from crewload.operators.staffing import Staffing

# Takes a header name and returns a typed expression for that column.
Converter = Callable[[str], Column]


def field(header: str, values: str = "fields") -> Column:
    """Return the value of the first column named ``header``, or null if the column is missing."""
    return F.expr(f"get({values}, CAST(array_position(header, '{header}') AS INT) - 1)")


def _sql_string_array(values) -> str:
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"


def extra_key_sql(header: str) -> str:
    """Return SQL for a header's ``extra`` key, escaped so it cannot match a numbered column."""
    return f"IF({header} RLIKE '#[0-9]+$', {header} || '#0', {header})"


@dataclass(frozen=True)
class Layout:
    """The header-to-column mapping and optional headers for one sheet kind."""

    kind: str
    table: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The headers that a valid file must contain."""
        return [header for header in self.columns if header not in self.optional]

    @property
    def date_headers(self) -> list[str]:
        """The headers of date columns."""
        return self._headers_of(DateType())

    @property
    def hour_headers(self) -> list[str]:
        """The headers of hour columns."""
        return self._headers_of(schema.HOURS_TYPE)

    def _headers_of(self, data_type: DataType) -> list[str]:
        table_schema: StructType = schema.TABLES[self.table]
        names = {column.name for column in table_schema if column.dataType == data_type}
        return [header for header, name in self.columns.items() if name in names]

    def converters(
        self, to_date: Converter, to_hours: Converter
    ) -> dict[str, Converter]:
        """Return the converter for each non-string column, keyed by header."""
        date_converters = dict.fromkeys(self.date_headers, to_date)
        return date_converters | dict.fromkeys(self.hour_headers, to_hours)

    def typed(self, to_date: Converter, to_hours: Converter) -> list[Column]:
        """Return typed expressions for the mapped columns, plus an ``extra`` map of the rest."""
        converters = self.converters(to_date, to_hours)
        mapped_columns = [
            converters.get(header, field)(header).alias(name)
            for header, name in self.columns.items()
        ]
        return [*mapped_columns, self._further_values().alias("extra")]

    def _further_values(self) -> Column:
        """Map extra values by header; blank or duplicate headers get a ``#<position>`` suffix."""
        name_sql = "get(header, place)"
        is_first_sql = f"array_position(header, {name_sql}) = place + 1"
        key_sql = f"""CASE
            WHEN {is_first_sql} AND array_contains({_sql_string_array(self.columns)}, {name_sql}) THEN NULL
            WHEN {is_first_sql} THEN {extra_key_sql(name_sql)}
            ELSE concat(coalesce({name_sql}, ''), '#', place + 1) END"""
        entries_sql = (
            f"transform(fields, (value, place) -> struct({key_sql} AS key, value))"
        )
        not_null_sql = "entry -> entry.key IS NOT NULL AND entry.value IS NOT NULL"
        return F.expr(f"map_from_entries(filter({entries_sql}, {not_null_sql}))")


MEMBERS = Layout("members", "employees", schema.MEMBER_HEADERS)
ALLOCATIONS = Layout(
    "allocations",
    "allocations",
    schema.ALLOCATION_HEADERS,
    schema.OPTIONAL_ALLOCATION_HEADERS,
)
LAYOUTS = (MEMBERS, ALLOCATIONS)
OTHER_KIND = "other"
UNKNOWN_KIND_REASON = "neither a members nor an allocation sheet"


def missing_headers() -> Column:
    """Return the headers required by a row's ``kind`` but not in ``header``, in layout order."""
    cases = " ".join(
        f"WHEN '{layout.kind}' THEN {_sql_string_array(layout.required)}"
        for layout in LAYOUTS
    )
    return F.expr(
        f"array_except(CASE kind {cases} ELSE array() END, coalesce(header, array()))"
    )


def kind_by_header() -> Column:
    """Return the sheet kind whose required headers are all in ``header``, or null if none match."""
    case_template = "WHEN size(array_except({}, header)) = 0 THEN '{}'"
    cases = " ".join(
        case_template.format(_sql_string_array(layout.required), layout.kind)
        for layout in LAYOUTS
    )
    return F.expr(f"CASE {cases} END")


def kind_by_path(patterns: Mapping[str, str] | None = None) -> Column:
    """Infer the sheet kind from ``file_path``, or return null to fall back to the header.

    ``patterns`` maps each kind to a path pattern with ``*`` wildcards; unmatched files get kind
    ``other``. Without patterns, the file name is checked for "member" or "allocation".
    """
    path = F.col("file_path")
    if patterns is None:
        file_name = F.lower(F.substring_index(path, "/", -1))
        matches = {
            layout.kind: file_name.contains(layout.kind.removesuffix("s"))
            for layout in LAYOUTS
        }
    elif patterns.keys() == {layout.kind for layout in LAYOUTS}:
        escaped = {
            kind: re.sub(r"([\\%_])", r"\\\1", pattern)
            for kind, pattern in patterns.items()
        }
        matches = {
            kind: path.like(pattern.replace("*", "%"))
            for kind, pattern in escaped.items()
        }
    else:
        raise ValueError("give a path or pattern both for members and for allocations")
    kinds = F.array_compact(
        F.array(*(F.when(is_match, kind) for kind, is_match in matches.items()))
    )
    return F.when(F.size(kinds) == 1, kinds[0]).when(
        F.size(kinds) == 0, patterns and OTHER_KIND
    )


def expand_extra_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``extra`` map into one column per key, with no limit on the column count.

    Names that collide case-insensitively with an earlier column get trailing underscores.
    """
    headers = df.selectExpr("explode(map_keys(extra))").distinct().collect()
    columns = {name.lower(): F.col(name) for name in df.columns if name != "extra"}
    for (header,) in sorted(headers):
        name = header
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = F.col("extra")[header].alias(name)
    return df.select(*columns.values())


def staffing_from_sheets(
    members_df: DataFrame,
    allocations_df: DataFrame,
    position_col: str,
    calendar: Calendar,
    scope: tuple[str, ...] = (),
) -> Staffing:
    """Build a ``Staffing`` from loaded sheets, ordered by file path and then ``position_col``."""
    order_cols = ("file_path", position_col)
    employee_order = {name: f"emp_{name}" for name in order_cols}
    allocation_order = {name: f"alloc_{name}" for name in order_cols}
    return Staffing(
        members_df.withColumnsRenamed(employee_order),
        allocations_df.withColumnsRenamed(allocation_order),
        calendar,
        scope,
        tuple(employee_order.values()),
        tuple(allocation_order.values()),
    )
