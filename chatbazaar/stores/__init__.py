"""Storage backends with atomic commits across multiple named tables.

Spark commits one write at a time, but a load writes thirteen tables and an audit row that must
stay consistent. A store adds only the final commit step: Spark stages every result in a new
location, and one small atomic operation then makes them all visible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from chatbazaar.scratch import scratch_path
from chatbazaar.sources.database import Database, is_jdbc_url
from chatbazaar.stores.folder import FolderStore
from chatbazaar.stores.jdbc import JdbcStore
from chatbazaar.stores.writes import (
    REMOVED,
    Append,
    Replace,
    Store,
    Upsert,
    Write,
    not_removed,
    read_or_empty,
)

__all__ = [
    "REMOVED",
    "Append",
    "FolderStore",
    "JdbcStore",
    "Replace",
    "Store",
    "Upsert",
    "Write",
    "not_removed",
    "open_store",
    "read_or_empty",
]


def open_store(
    spark: SparkSession, location: str | None, options: Mapping[str, str] | None = None
) -> Store:
    """Open the store at a folder or `jdbc:` URL, or a new session-scoped store if none is given."""
    if location and is_jdbc_url(location):
        return JdbcStore(Database(spark, location, options))
    return FolderStore(spark, location or scratch_path(spark, "store"))
