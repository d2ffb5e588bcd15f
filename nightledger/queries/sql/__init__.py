"""Reference implementations of the queries in plain DuckDB SQL.

Each ``<name>.sql`` file is a single SELECT that references tables in a data folder and other files
in this package by name. A file with a ``$something`` placeholder is a macro that accepts any
relation and is called as ``name(relation)``. The statements favour obvious correctness over speed
and use a different approach from the Spark code where possible. The tests compare the two.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


@cache
def names() -> frozenset[str]:
    """Return the names of all relations and macros defined in SQL files."""
    return frozenset(path.stem for path in _SQL_DIR.glob("*.sql"))


def _render_select(name: str, argument: str = "") -> str:
    sql = re.sub(
        r"\$\w+", argument, (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\b(FROM|JOIN) (\w+)\((\w+)\)",
        lambda match: f"{match[1]} (\n{_render_select(match[2], match[3])})",
        sql,
    )


def _collect_ctes(name: str, ctes: dict[str, str]) -> dict[str, str]:
    sql = _render_select(name)
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency in names() and dependency not in ctes:
            _collect_ctes(dependency, ctes)
    ctes[name] = sql
    return ctes


def build_statement(name: str) -> str:
    """Build the SQL statement for ``name``, including all its dependencies as CTEs."""
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _collect_ctes(name, {}).items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
