"""Build header rows for org unit reports from either column names or uploaded headings.

Both produce ``org_unit``, ``sheet`` and ``columns``. Each column spec has a ``heading`` and a value
source: the report's ``column``, falling back to the ``further`` key in a booking's ``extra`` map.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.schema import ALLOCATED, ALLOCATION_HEADERS, IDLE, NOT_FULL, SUMMARY
from crewload.sources.layouts import ALLOCATIONS, extra_key_sql

# Headings that a report adds to the uploaded ones, mapped to their source columns.
SUMMARY_HEADINGS = {
    "Month": "month",
    "Week number": "week_number",
    "Acc": "headcount",
    "Type": "type",
}
PERSON_HEADINGS = {
    "Name": "name",
    "Acc": "acc",
    "Branch": "branch",
    "Job Title": "job_title",
}
WEEK_HEADINGS = {
    "project_duration": "date",
    "all_date": "date",
    "Month": "month",
    "Week": "iso_week",
    "Week number": "week_number",
}


def _column_spec(
    heading: Column | str, column: Column | str | None, extra_key: Column | None
) -> Column:
    fields = {"heading": heading, "column": column, "further": extra_key}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def _fixed_column_specs(headings: Iterable[tuple[str, str]]) -> Column:
    return F.array(
        *(_column_spec(heading, column, None) for heading, column in headings)
    )


def _explode_sheets(units_df: DataFrame, sheet_specs: dict[str, Column]) -> DataFrame:
    sheets = (
        F.struct(F.lit(s).alias("sheet"), c.alias("columns"))
        for s, c in sheet_specs.items()
    )
    return units_df.select("org_unit", F.inline(F.array(*sheets)))


def get_column_names(units_df: DataFrame, sheets: dict[str, DataFrame]) -> DataFrame:
    """Return each sheet's column names, expanding ``extra`` into each org unit's sorted keys."""
    keys_df = units_df.selectExpr("org_unit", "CAST(NULL AS STRING) AS key")
    sheet_specs = {}
    for name, sheet_df in sheets.items():
        base_columns = (
            column for column in sheet_df.columns if column not in ("org_unit", "extra")
        )
        sheet_specs[name] = _fixed_column_specs(
            (column, column) for column in base_columns
        )
        if "extra" in sheet_df.columns:
            keys_df = keys_df.union(
                sheet_df.selectExpr("org_unit", "explode(map_keys(extra))")
            )
            extra_specs = F.transform("keys", lambda key: _column_spec(key, None, key))
            sheet_specs[name] = F.concat(sheet_specs[name], extra_specs)
    unit_keys_df = keys_df.groupBy("org_unit").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    return _explode_sheets(unit_keys_df, sheet_specs)


def _disambiguate_headings(specs: Column, other_specs: Column, suffix: str) -> Column:
    """Append ``suffix`` to headings that collide with ``other_specs`` until the name is unused."""
    sorted_headings = F.sort_array(F.concat(specs["heading"], other_specs["heading"]))

    def suffix_on_collision(name: Column, existing: Column) -> Column:
        return F.when(name == existing, F.concat(name, F.lit(suffix))).otherwise(name)

    def resolve_collision(spec: Column) -> Column:
        unique_heading = F.aggregate(
            sorted_headings, spec["heading"], suffix_on_collision
        )
        has_collision = F.array_contains(other_specs["heading"], spec["heading"])
        return F.when(
            has_collision, spec.withField("heading", unique_heading)
        ).otherwise(spec)

    return F.transform(specs, resolve_collision)


def uploaded_headings(units_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each org unit's booking headings in source order, plus those the report adds.

    ``files_df`` is the workbook audit table. If a booking heading collides with an added heading,
    they are suffixed with ``_x`` and ``_y`` respectively.
    """
    header_map = F.create_map(
        *(F.lit(text) for entry in ALLOCATION_HEADERS.items() for text in entry)
    )
    heading = F.col("heading")
    spec = _column_spec(
        heading, header_map[heading], F.expr(extra_key_sql("heading"))
    ).alias("column")
    uploaded_df = (
        files_df.filter(f"verdict = 'ok' AND kind = '{ALLOCATIONS.kind}'")
        .select(
            "org_unit", "file_path", F.posexplode("header").alias("place", "heading")
        )
        .filter("heading IS NOT NULL")
        .groupBy("org_unit", "heading")
        .agg(F.min(F.struct("file_path", "place")).alias("first"))
        .groupBy("org_unit")
        .agg(
            F.sort_array(F.collect_list(F.struct("first", spec)))["column"].alias(
                "booking"
            )
        )
    )

    def build_roster_specs(added_headings: dict[str, str]) -> Column:
        booking = F.col("booking")
        added = _fixed_column_specs(added_headings.items())
        return F.concat(
            _disambiguate_headings(booking, added, "_x"),
            _disambiguate_headings(added, booking, "_y"),
        )

    sheet_specs = {
        SUMMARY: _fixed_column_specs(SUMMARY_HEADINGS.items()),
        ALLOCATED: build_roster_specs(WEEK_HEADINGS | PERSON_HEADINGS),
        NOT_FULL: build_roster_specs(WEEK_HEADINGS),
        IDLE: _fixed_column_specs(PERSON_HEADINGS.items()),
    }
    return _explode_sheets(
        uploaded_df.join(units_df, "org_unit", "left_semi"), sheet_specs
    )
