"""A JDBC table store for dashboards that read from a SQL database."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.operators.frames import single_row_df, union_by_name
from chatbazaar.session import run_concurrently
from chatbazaar.sources.database import Database
from chatbazaar.stores.writes import (
    REMOVED,
    Append,
    Replace,
    Upsert,
    Write,
    check_one_write_per_table,
)

# Databases can only index text columns with a declared length. A longer key fails the commit.
KEY_LENGTH_SETTING = "spark.chatbazaar.store.keyLength"
DEFAULT_KEY_LENGTH = 1_000

_MARKERS_TABLE = "store_marks"
_STAGING_PREFIX = "staging_"


class JdbcStore:
    """A table store backed by a SQL database.

    Executors write each result to a staging table in parallel. A single database transaction then
    applies all of them to their target tables, so readers never see a partial load.

    Some databases ignore trailing spaces when comparing strings. String keys are therefore also
    matched by length, and their index is not unique. The collation must be case-sensitive.
    """

    def __init__(self, database: Database):
        self.spark = database.spark
        self._database = database

    def tables(self) -> list[str]:
        names = self._database.table_names() - {_MARKERS_TABLE}
        return sorted(name for name in names if not name.startswith(_STAGING_PREFIX))

    def read(self, table: str) -> DataFrame:
        return self._database.read(table)

    def mark(self, name: str) -> int | None:
        if _MARKERS_TABLE not in self._database.table_names():
            return None
        row = self.read(_MARKERS_TABLE).filter(F.col("name") == name).first()
        return row["number"] if row else None

    def publish(
        self,
        writes: Sequence[Write],
        markers: Mapping[str, int] | None = None,
        last: Callable[[], Write] | None = None,
    ) -> None:
        check_one_write_per_table(writes)
        if markers:
            markers_df = union_by_name(
                single_row_df(self.spark, name=name, number=n)
                for name, n in markers.items()
            )
            markers_df = markers_df.withColumn("number", F.col("number").cast("bigint"))
            writes = [*writes, Upsert(_MARKERS_TABLE, markers_df, ["name"])]
        staged: dict[str, Write] = {}
        try:
            self._stage(writes, staged)
            if last:
                self._stage([last()], staged)
            self._database.transact(
                [sql for item in staged.items() for sql in self._moves(*item)]
            )
        finally:
            created_tables = self._database.table_names() & set(staged)
            self._database.transact([f"DROP TABLE {name}" for name in created_tables])

    def _stage(self, writes: Sequence[Write], staged: dict[str, Write]) -> None:
        """Load each write into a new staging table, recording it in `staged` before creating it."""
        pending_writes = {
            f"{_STAGING_PREFIX}{uuid.uuid4().hex}": write for write in writes
        }
        staged.update(pending_writes)
        existing_tables = self._database.table_names()
        load_tasks = []
        for staging, write in pending_writes.items():
            key = () if isinstance(write, Append) else write.key
            if write.table not in existing_tables:
                self._create(write.table, write.rows.drop(REMOVED), key)
                self._index(write.table, key, unique=not _text_columns(write.rows, key))
            self._create(staging, _staged_rows(write), key)
            load_tasks.append(
                self._database.writer(staging, _staged_rows(write)).mode("append").save
            )
        run_concurrently(self.spark, load_tasks)
        for staging, write in pending_writes.items():
            self._index(
                staging, write.key if isinstance(write, Upsert) else (), unique=False
            )

    def _create(self, table: str, template_df: DataFrame, key: Sequence[str]) -> None:
        """Create an empty table. String keys use VARCHAR, which every database can compare."""
        writer = self._database.writer(table, template_df.limit(0))
        length = int(self.spark.conf.get(KEY_LENGTH_SETTING, str(DEFAULT_KEY_LENGTH)))
        column_types = [
            f"{name} VARCHAR({length})" for name in _text_columns(template_df, key)
        ]
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.save()

    def _index(self, table: str, key: Sequence[str], unique: bool) -> None:
        if key:
            index_type = "UNIQUE INDEX" if unique else "INDEX"
            columns = ", ".join(map(self._database.quoted, key))
            self._database.transact(
                [f"CREATE {index_type} {table}_key ON {table} ({columns})"]
            )

    def _moves(self, staging: str, write: Write) -> Iterator[str]:
        """Yield the SQL statements that apply a staged write to its target table."""
        quote = self._database.quoted
        columns = ", ".join(map(quote, write.rows.drop(REMOVED).columns))
        insert_sql = (
            f"INSERT INTO {write.table} ({columns}) SELECT {columns} FROM {staging}"
        )
        if isinstance(write, Replace):
            yield f"DELETE FROM {write.table}"
        if isinstance(write, Upsert):
            join_conditions = [
                f"{staging}.{k} = {write.table}.{k}" for k in map(quote, write.key)
            ]
            join_conditions += [
                f"LENGTH({staging}.{k}) = LENGTH({write.table}.{k})"
                for k in map(quote, _text_columns(write.rows, write.key))
            ]
            where_clause = f"WHERE {' AND '.join(join_conditions)}"
            for column in map(quote, write.insert_only):
                subquery = (
                    f"(SELECT {write.table}.{column} FROM {write.table} {where_clause})"
                )
                yield f"UPDATE {staging} SET {column} = {subquery} WHERE EXISTS {subquery}"
            yield f"DELETE FROM {write.table} WHERE EXISTS (SELECT 1 FROM {staging} {where_clause})"
            insert_sql += f" WHERE {quote(REMOVED)} = 0"
        yield insert_sql


def _text_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if (name, "string") in df.dtypes]


def _staged_rows(write: Write) -> DataFrame:
    if not isinstance(write, Upsert):
        return write.rows
    is_removed = (
        F.col(REMOVED).eqNullSafe(True)
        if REMOVED in write.rows.columns
        else F.lit(False)
    )
    return write.rows.withColumn(REMOVED, is_removed.cast("int"))
