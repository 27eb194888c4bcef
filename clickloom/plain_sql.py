"""Load the reference SQL queries that define each job's expected output.

Each package stores its queries in its ``sql`` directory. They are written for DuckDB and favor
clarity over scalability. The tests compare every job's output with its reference query.
"""

import re
from importlib.resources import files
from pathlib import Path

_SQL_FOLDERS = [
    files("clickloom") / package / "sql"
    for package in ("plans", "analytics", "streaming")
]


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the query in ``<name>.sql`` and expand its subquery placeholders."""
    for sql_dir in (*_SQL_FOLDERS, *extra_dirs):
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            return expand_subqueries(path.read_text(encoding="utf-8"), *extra_dirs)
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_subqueries(sql: str, *extra_dirs: Path) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named query as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1], *extra_dirs)})", sql
    )
