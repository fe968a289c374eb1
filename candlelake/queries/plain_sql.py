"""Reference DuckDB SQL that the tests compare query results against.

A file may begin with ``-- uses: a, b AS c`` to include other files as CTEs under those names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, by name in dependency order."""
    uses_match = re.match(r"-- uses: (.+)", _files()[name])
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        dependency_name, _, alias = dependency.partition(" AS ")
        ctes |= _resolve_sql_steps(dependency_name)
        if alias:
            ctes[alias] = f"SELECT * FROM {dependency_name}\n"
    return ctes | {name: _files()[name]}


def has_sql_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return name in _files()


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for the query ``name`` over views of the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
