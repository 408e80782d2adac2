"""DuckDB SQL equivalents of the queries, used to validate their results independently.

Each query's SQL lives next to its module, in a ``.sql`` file named after the query. A directive such as
``-- uses: current_loans`` includes another file as a CTE of that name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def _expand_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if uses_match is None:
        return sql
    ctes = [
        f"{name} AS (\n{load_named_sql(name)})" for name in uses_match[1].split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"


def load_named_sql(name: str) -> str:
    """Load ``NAME.sql`` from the package, with its dependencies inlined as CTEs."""
    return _expand_sql(next(PACKAGE_DIR.rglob(f"{name}.sql")))


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL that produces the same rows as ``query``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql(path) if path.exists() else None
