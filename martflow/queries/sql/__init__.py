"""Reference DuckDB SQL that defines each query's expected result for the tests.

The SQL uses plain joins and window functions, so it shares none of the optimizations that let the Spark plans
scale. A file's `-- uses:` line lists the common table expressions (CTEs) in `shared/` that it depends on.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the `-- uses:` line and return a single SQL statement."""
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = (
        (_SQL_FOLDER / "shared" / f"{name}.sql").read_text("utf-8").strip()
        for name in uses_match[1].split(", ")
    )
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def load_query_sql(name: str) -> str:
    """Load a query's SQL with its shared CTEs. The SQL expects views named after the data directory's tables."""
    return with_shared_ctes((_SQL_FOLDER / f"{name}.sql").read_text("utf-8"))
