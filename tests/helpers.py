"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from crewload import YEAR_2023, Calendar, Staffing
from crewload.plans.statements import load_statement
from crewload.schema import TABLES

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the declared schema of ``name``.

    Dates may be ISO strings. The first column defaults to the 1-based row number.
    """
    schema = TABLES[name]
    parsers = {field.name: _PARSERS.get(field.dataType.typeName()) for field in schema}
    typed_rows = [
        {schema.names[0]: row_no}
        | {
            column: (
                parsers[column](str(value))
                if parsers[column] and value is not None
                else value
            )
            for column, value in row.items()
        }
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_data(folder: Path, **tables: list[dict]) -> str:
    """Write all declared tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def booking(username, from_date, to_date, hours=8, project="P1", **overrides) -> dict:
    dates = {"from_date": from_date, "to_date": to_date}
    return (
        {"username": username, "project": project, "hours_per_day": hours}
        | dates
        | overrides
    )


def change(
    change_id: int, op: str, changed_at: str, received_at: str | None = None, **row
) -> dict:
    timestamps = {"changed_at": changed_at, "received_at": received_at or changed_at}
    return {"change_id": change_id, "op": op} | timestamps | row


def make_staffing(
    spark: SparkSession,
    employees: list,
    allocations: list[dict],
    calendar: Calendar = YEAR_2023,
) -> Staffing:
    """Build a ``Staffing``. A string in ``employees`` is an account with no start or end date."""
    employee_rows = [
        {"acc": entry} if isinstance(entry, str) else entry for entry in employees
    ]
    return Staffing(
        table(spark, "employees", employee_rows),
        table(spark, "allocations", allocations),
        calendar,
    )


def dates_between(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=repr)


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the total number of shuffle records written."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        child_records = sum(
            count_records(children.apply(i)) for i in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_records + node.metrics().apply("shuffleRecordsWritten").value()
        return child_records

    rows.collect()
    return count_records(rows._jdf.queryExecution().executedPlan())


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def run_named_query(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements and return its rows as dicts."""
    return run_sql(data_dir, load_statement(name)).to_pylist()


def _schema_string(result: pa.Table) -> str:
    return from_arrow_schema(result.schema, prefer_timestamp_ntz=True).simpleString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-12."""
    assert _schema_string(actual) == _schema_string(expected)

    def to_sorted_rows(result: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in result.columns), strict=True)
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under ``folder``."""
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def inject_failure(monkeypatch, target, name: str, predicate) -> None:
    """Patch ``target.name`` to raise instead of running on the first call matching ``predicate``."""
    original, pending = getattr(target, name), [True]

    def fail_once(*args, **kwargs):
        if pending and predicate(*args, **kwargs):
            pending.clear()
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)
