"""Reference SQL implementations of the queries.

Most queries have one in their package's ``sql`` directory, named after the function. Each targets
DuckDB over the export layout, assumes the default arguments, and favours simplicity over
scalability. The tests compare each query's output with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def plain_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or ``None`` if it cannot be expressed in SQL."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
