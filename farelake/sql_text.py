"""Reference SQL statements, in the DuckDB dialect, that define each query's expected result.

Each package stores its statements in its `sql` directory. They are written for clarity rather than
scale, and the tests compare every Spark result against its reference statement.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# CTEs shared by multiple statements. Each must be listed after its dependencies.
_SHARED_CTES = (
    "all_loads",
    "valid_loads",
    "valid_trips",
    "fact_rows",
    "staged_days",
    "trip_versions",
    "point_zones",
    "file_lines",
    "typed_lines",
    "typed_by_header",
    "file_totals",
    "typed_raw",
)


def list_statement_names() -> list[str]:
    """Return the sorted names of all queries that have a reference statement."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_statement(name: str) -> str:
    """Load a statement with its shared CTEs. The SQL expects the input tables to exist as views."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b(from|join) {name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} as (\n{_read_shared_cte(name)})")
    return (
        "with " + ",\n".join(ctes) + f"\nselect * from (\n{query})" if ctes else query
    )


def _read_shared_cte(name: str) -> str:
    """Read a shared CTE's SQL, recursively expanding `-- include <name>` directives."""
    sql = (_PACKAGE_DIR / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^-- include (\w+)$", lambda match: _read_shared_cte(match[1]), sql
    )
