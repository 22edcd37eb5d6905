"""The backend-independent store interface and its write operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.schemas import Table

REMOVED = "_removed"


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with `rows`. Database stores index the `key`, if one is given."""

    table: str
    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table. In a keyed table, their keys must never have been used before."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Update or insert `rows` by `key`, at a cost proportional to the number of upserted rows.

    A row whose optional `REMOVED` column is true is a tombstone that deletes its key instead.
    Columns in `insert_only` keep the value they had when the row was first inserted.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    insert_only: Sequence[str] = ()


Write = Replace | Append | Upsert


class Store(Protocol):
    """The interface that jobs use to read and write tables."""

    spark: SparkSession

    def tables(self) -> list[str]:
        """Return the table names in sorted order."""

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows."""

    def mark(self, name: str) -> int | None:
        """Return a marker committed with the tables, such as the last applied batch ID."""

    def publish(
        self,
        writes: Sequence[Write],
        markers: Mapping[str, int] | None = None,
        last: Callable[[], Write] | None = None,
    ) -> None:
        """Atomically commit the markers and at most one write per table, creating missing tables.

        `last` is called once the other writes are staged and returns one final write, such as an
        audit row that records how long they took.
        """


def not_removed(df: DataFrame) -> DataFrame:
    """Filter out rows flagged `REMOVED` and drop that column."""
    return (
        df.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED)
        if REMOVED in df.columns
        else df
    )


def read_or_empty(store: Store, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
    return (
        store.read(table.name)
        if table.name in store.tables()
        else table.empty(store.spark)
    )


def check_one_write_per_table(writes: Sequence[Write]) -> None:
    if len({write.table for write in writes}) < len(writes):
        raise ValueError("a table can be written only once per publication")
