"""Reference queries for the plans, written in DuckDB SQL over views named after the tables.

A reference query defines *what* a plan returns as directly as possible, without regard for scale. The
tests compare every plan against its reference query. A file can declare dependencies on others in a
line ``-- uses: first, second``; they become common table expressions (CTEs) with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parents[1].glob("*/sql/*.sql")}


def has_plan_sql(plan_name: str) -> bool:
    """Return whether the named plan has a reference query."""
    return plan_name in _SQL_FILES


def get_plan_sql(plan_name: str) -> str:
    """Return the named plan's reference query, with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(name: str) -> None:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            load_with_dependencies(dependency)
        sql_by_name.setdefault(name, sql)

    load_with_dependencies(plan_name)
    ctes = ",\n".join(f'"{name}" AS (\n{sql})' for name, sql in sql_by_name.items())
    return f'WITH {ctes}\nSELECT * FROM "{plan_name}"'
