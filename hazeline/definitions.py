"""Reference SQL definitions of the queries.

Most queries have an adjacent ``.sql`` file with an equivalent DuckDB query, written for simplicity rather than
scalability. The tests compare the two results. A ``-- uses: a, b`` directive includes other definitions as CTEs
with those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over the base tables, with its dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql_definition(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
