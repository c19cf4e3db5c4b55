"""DuckDB reference queries that define each plan's expected output for the tests.

The queries are deliberately naive: they use cross joins and sort each subscriber's full history, so
they share no optimisations with the Spark code. A file can declare dependencies on other files with
``-- uses: one, other`` and then query them as CTEs. A ``-- swaps: one = other`` directive makes all of
those queries read ``other`` in place of ``one``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    }
    return {name: _build_query_with_ctes(name, sql_by_name) for name in sql_by_name}


def _build_query_with_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    overrides = dict(
        re.findall(r"^-- swaps: (\w+) = (\w+)$", sql_by_name[name], re.MULTILINE)
    )
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_by_name[overrides.get(cte_name, cte_name)]
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
