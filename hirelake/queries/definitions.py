"""Reference definitions of the queries in plain DuckDB SQL.

The files in sql/ are written for clarity and not for scale. They serve as an executable specification, against
which the tests compare the Spark plans. A file can reference the input tables and any other file by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definition_names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def read_sql_file(name: str) -> str:
    """Return a definition's raw SQL, which may reference other definitions as tables."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def inline_dependencies(sql: str) -> str:
    """Prepend the definitions that `sql` depends on as CTEs, producing one statement over the input tables."""
    definition_names = set(list_definition_names())
    ctes = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in definition_names and name not in ctes:
                collect_dependencies(read_sql_file(name))
                ctes[name] = f"{name} AS (\n{read_sql_file(name)})"

    collect_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


def get_standalone_sql(name: str) -> str:
    """Return a query's SQL with all dependencies inlined."""
    return inline_dependencies(read_sql_file(name))
