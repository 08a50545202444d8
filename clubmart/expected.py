"""Reference SQL for validating query results with DuckDB.

Each package stores its statements in a ``sql`` directory. They use the default rules and are
written for clarity rather than scale. A ``-- uses: a, b`` line declares dependencies on other
statements, which can then be referenced as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``."""
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Return the reference SQL for ``name``, ready to run against the warehouse tables."""
    return standalone_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def standalone_sql(statement: str) -> str:
    """Return ``statement`` with its dependencies prepended as CTEs."""
    ctes = {**_resolve_dependencies(statement), "result": statement}
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM result"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
