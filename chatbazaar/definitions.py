"""Reference SQL that documents the queries and that tests compare the Spark results against.

A query is defined in `sql/<function name>.sql` in its package, using the DuckDB dialect and views
named after the input tables. A `{{package/name}}` placeholder includes that package's
`sql/name.sql`. Queries that cannot be fully expressed in SQL have no definition.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query with default parameters, or None if there is none."""
    package = query.__module__.removeprefix("chatbazaar.").partition(".")[0]
    return (
        read_sql(package, query.__name__)
        if _get_sql_path(package, query.__name__).is_file()
        else None
    )


def read_sql(package: str, name: str) -> str:
    """Read a package's SQL file and recursively expand its includes."""
    sql = _get_sql_path(package, name).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)/(\w+)\}\}", lambda match: read_sql(*match.groups()), sql)


def _get_sql_path(package: str, name: str):
    return files("chatbazaar") / package / "sql" / f"{name}.sql"
