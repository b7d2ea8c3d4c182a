"""Load each job's reference DuckDB query from ``sql/<job>.sql`` in the job's package.

The queries use naive daily and pairwise logic, independent of the Spark implementation, so they
serve as both a specification and a cross-check. A first line of ``-- with: a, b`` declares other
SQL files to include as common table expressions (CTEs).
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_DEPENDENCY_PREFIX = "-- with:"


def _get_sql_file(name: str, package: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _resolve_dependencies(
    name: str, package: str, resolved: dict[str, str]
) -> dict[str, str]:
    if name not in resolved:
        sql = _get_sql_file(name, package).read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            dependencies, sql = sql.removeprefix(_DEPENDENCY_PREFIX).split("\n", 1)
            for dependency in dependencies.split(","):
                _resolve_dependencies(dependency.strip(), package, resolved)
        resolved[name] = sql
    return resolved


def load_statement(name: str, package: str = __package__) -> str:
    """Load ``sql/<name>.sql`` as a self-contained query over views named after the input tables."""
    queries = _resolve_dependencies(name, package, {})
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference query, or None if it has no SQL equivalent."""
    name = job.__name__
    package = job.__module__.rpartition(".")[0]
    return (
        load_statement(name, package)
        if package and _get_sql_file(name, package).is_file()
        else None
    )
