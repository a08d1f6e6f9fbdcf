"""Reference SQL definitions of the query results.

Each package stores its definitions in its ``sql`` folder. They use the DuckDB dialect and read from
views named after the input tables. They favor clarity over scalability, and the tests compare the
Spark jobs' output against them. A ``-- uses: a, b`` line includes other definitions as named CTEs.
"""

import re
from pathlib import Path


def _read_statement(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    dependencies = []
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_read_statement(name)), name]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(statement: str) -> str:
    """Return ``statement`` with all its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_statement(name)})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def get_definition_sql(name: str) -> str:
    """Return the runnable SQL for the definition ``name``."""
    return build_standalone_sql(_read_statement(name))


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return any(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
