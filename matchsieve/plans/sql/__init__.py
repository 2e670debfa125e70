"""Independent DuckDB SQL reference implementations of the exact queries, used by the tests.

Each file contains one SELECT over the input tables. A `-- uses: a, b as c` line declares other
files in this directory as dependencies, which are included as CTEs. `as` aliases a dependency so
that it can shadow an input table.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def is_stated(name: str) -> bool:
    """Return whether a SQL file exists for the query or intermediate result `name`."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a single SQL statement for `name`, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, name, ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dep_name, _, dep_alias = dependency.partition(" as ")
            _collect_dependencies(dep_name, dep_alias or dep_name, ctes)
    ctes[alias] = sql
