"""A Parquet table store for any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.errors import ConcurrentPublishError
from chatbazaar.files import Folder
from chatbazaar.operators.joins import (
    estimate_size_bytes,
    can_broadcast,
    semi_join,
    anti_join,
)
from chatbazaar.operators.keyed import latest_per_key, with_stored_values
from chatbazaar.operators.sieve import bloom_filter_predicate, key_range_predicate
from chatbazaar.session import run_concurrently
from chatbazaar.stores.writes import (
    REMOVED,
    Append,
    Upsert,
    Write,
    check_one_write_per_table,
    not_removed,
)

_MANIFESTS_DIR = "_versions"
_CHANGE_COLUMNS = {REMOVED: "boolean", "_version": "bigint"}
# Above this ratio of base size to change size, scanning a table twice is cheaper than shuffling it.
_PREFILTER_RATIO = 8


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry: its schema, base data folders, upsert folders and key."""

    columns: dict[str, str]
    parts: list[str]
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class FolderStore:
    """Versioned Parquet tables under one root folder.

    Data is always written to new subfolders. A numbered JSON manifest then lists the subfolders
    that make up each table, so commits are atomic for readers and a failed job leaves the previous
    version intact. Nothing is overwritten or deleted.

    An instance works on the snapshot in `basis`, the version it opened or last published.
    Concurrent writers are safe only if the file system rejects a rename onto an existing file, as
    HDFS does.
    """

    # Each append or upsert adds a folder to its table. At this threshold, the newest are compacted.
    MAX_FOLDERS = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._manifests = self._root.child(_MANIFESTS_DIR)
        self.version = self._latest_version()
        self.go_back_to(self.version)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Folder(spark, root).has(_MANIFESTS_DIR)

    def go_back_to(self, version: int) -> None:
        """Roll this instance back to `version`. Other readers see it after the next commit."""
        self.basis = version
        self._tables: dict[str, _ManifestEntry] = {}
        self._marks: dict[str, int | str] = {}
        if version:
            manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
            self._tables = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
            self._marks = manifest["marks"]

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def mark(self, name: str) -> int | str | None:
        return self._marks.get(name)

    def read(self, table: str) -> DataFrame:
        """Read the current rows, usually without shuffling the unchanged rows of a large table."""
        entry = self._entry(table)
        base_df = self._scan(entry.columns, entry.parts)
        if not entry.changes:
            return base_df
        changes_df = self._latest_changes(entry, entry.changes).drop("_version")
        current_df = not_removed(changes_df)
        all_changes_df = self._scan(entry.columns, entry.changes)
        changed_keys_df = all_changes_df.select(*entry.key)
        has_few_changes = estimate_size_bytes(
            all_changes_df
        ) * _PREFILTER_RATIO < estimate_size_bytes(base_df)
        if has_few_changes and not can_broadcast(changed_keys_df):
            may_be_changed = bloom_filter_predicate(changed_keys_df, *entry.key)
            current_df = base_df.filter(~may_be_changed).unionByName(current_df)
            base_df = base_df.filter(may_be_changed)
        return anti_join(base_df, changes_df, entry.key).unionByName(current_df)

    def read_some(
        self,
        table: str,
        key_filter: Callable[[DataFrame], DataFrame],
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current rows that pass `key_filter`, which must use only key columns.

        Unlike a filter on `read`, it is applied before upserts are merged, so only matching rows
        are shuffled. `only` prunes columns at the same stage and must include the key.
        """
        entry = self._entry(table)
        columns = {name: entry.columns[name] for name in only or entry.columns}
        if not entry.changes:
            return key_filter(self._scan(columns, entry.parts))
        versions_df = self._scan(
            {**columns, **_CHANGE_COLUMNS}, entry.parts + entry.changes
        )
        latest_df = latest_per_key(key_filter(versions_df), entry.key, ["_version"])
        return not_removed(latest_df).select(*columns)

    def read_keys(
        self,
        table: str,
        keys_df: DataFrame,
        key: Sequence[str],
        range_columns: Sequence[str] = (),
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current rows whose `key` is in `keys_df`, optionally pruning columns to `only`.

        Upserted rows are sorted by key, so a scan of a large table skips data outside the ranges
        that `keys_df` covers in `range_columns` (by default, the first key column).
        """
        entry = self._entry(table)
        is_small = can_broadcast(self._scan(entry.columns, entry.parts + entry.changes))
        in_range = (
            "true"
            if is_small
            else key_range_predicate(keys_df, *(range_columns or key[:1]))
        )
        return self.read_some(
            table, lambda df: semi_join(df.filter(in_range), keys_df, key), only
        )

    def last_written(self, table: str) -> DataFrame:
        """Return the rows inserted or updated by the table's latest write."""
        entry = self._entry(table)
        latest_folder = (entry.changes or entry.parts)[-1]
        return not_removed(
            self._scan({**entry.columns, REMOVED: "boolean"}, [latest_folder])
        )

    def publish(
        self,
        writes: Sequence[Write],
        markers: Mapping[str, int | str] | None = None,
        last: Callable[[], Write] | None = None,
    ) -> None:
        check_one_write_per_table(writes)
        entries = run_concurrently(
            self.spark, [partial(self._stage, write) for write in writes]
        )
        tables = {
            **self._tables,
            **{write.table: entry for write, entry in zip(writes, entries)},
        }
        if last:
            final_write = last()
            tables[final_write.table] = self._stage(final_write)
        markers = {**self._marks, **(markers or {})}
        serialized_tables = {name: asdict(entry) for name, entry in tables.items()}
        manifest = json.dumps({"tables": serialized_tables, "marks": markers})
        if not self._manifests.create_text(_manifest_name(self.version + 1), manifest):
            raise ConcurrentPublishError(
                f"{self._root.path} changed after version {self.version}"
            )
        self.version, self._tables, self._marks = self.version + 1, tables, markers
        self.basis = self.version

    def unused_folders(self) -> list[str]:
        """List data folders used only by older versions or failed jobs, for retention cleanup."""
        referenced = {
            part
            for entry in self._tables.values()
            for part in entry.parts + entry.changes
        }
        return [
            f"{self._root.path}/{table}/{name}"
            for table in self.tables()
            for name in self._root.child(table).names()
            if f"{table}/{name}" not in referenced
        ]

    def _entry(self, table: str) -> _ManifestEntry:
        if table not in self._tables:
            raise LookupError(f"no table {table!r} in {self._root.path}")
        return self._tables[table]

    def _stage(self, write: Write) -> _ManifestEntry:
        """Write the data for one table and return its next manifest entry."""
        if isinstance(write, (Append, Upsert)) and write.table in self._tables:
            return self._stage_change(write)
        df = self._upserted(write) if isinstance(write, Upsert) else write.rows
        return self._stage_whole(write.table, not_removed(df))

    def _upserted(self, write: Upsert) -> DataFrame:
        df = write.rows
        if write.insert_only and write.table in self._tables:
            immutable_columns = [*write.key, *write.insert_only]
            stored_df = self.read_keys(
                write.table, df, write.key, only=immutable_columns
            )
            df = with_stored_values(df, stored_df, write.key)
        return df.sortWithinPartitions(*write.key)

    def _stage_change(self, write: Append | Upsert) -> _ManifestEntry:
        entry = self._compacted(write.table)
        columns = {name: dtype for name, dtype in write.rows.dtypes if name != REMOVED}
        if columns != entry.columns:
            raise ValueError(
                f"{write.table} has columns {entry.columns}, not {columns}"
            )
        if isinstance(write, Append):
            return replace(
                entry, parts=[*entry.parts, self._write(write.table, write.rows)]
            )
        df = self._upserted(write).selectExpr("*", f"{self.version}L AS _version")
        part = self._write(write.table, df)
        return replace(entry, key=list(write.key), changes=[*entry.changes, part])

    def _compacted(self, table: str) -> _ManifestEntry:
        """Compact the table if it has too many folders, and return its manifest entry."""
        entry = self._tables[table]
        if len(entry.changes) >= self.MAX_FOLDERS:
            folders = entry.parts + entry.changes
            n = self._worth_merging(folders)
            if n == len(folders):
                return self._stage_whole(
                    table, self.read(table).sortWithinPartitions(*entry.key)
                )
            latest_df = self._latest_changes(entry, entry.changes[-n:])
            compacted_part = self._write(
                table, latest_df.sortWithinPartitions(*entry.key)
            )
            return replace(entry, changes=[*entry.changes[:-n], compacted_part])
        if len(entry.parts) >= self.MAX_FOLDERS:
            n = self._worth_merging(entry.parts)
            compacted_part = self._write(
                table, self._scan(entry.columns, entry.parts[-n:])
            )
            return replace(entry, parts=[*entry.parts[:-n], compacted_part])
        return entry

    def _worth_merging(self, folders: Sequence[str]) -> int:
        """Choose how many recent folders to compact, so small writes never rewrite a large one."""
        sizes = [self._root.size(folder) for folder in reversed(folders)]
        n = 2
        while n < len(sizes) and sizes[n] <= 2 * sum(sizes[:n]):
            n += 1
        return n

    def _latest_changes(
        self, entry: _ManifestEntry, folders: Sequence[str]
    ) -> DataFrame:
        changes_df = self._scan({**entry.columns, **_CHANGE_COLUMNS}, folders)
        return (
            latest_per_key(changes_df, entry.key, ["_version"])
            if len(folders) > 1
            else changes_df
        )

    def _stage_whole(self, table: str, df: DataFrame) -> _ManifestEntry:
        return _ManifestEntry(dict(df.dtypes), [self._write(table, df)])

    def _write(self, table: str, df: DataFrame) -> str:
        part = f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._root.path}/{part}")
        return part

    def _scan(self, columns: Mapping[str, str], parts: Sequence[str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        paths = (f"{self._root.path}/{part}" for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest_version(self) -> int:
        """Find the latest version without listing files, by exponential search.

        This relies on version numbers having no gaps.
        """
        version, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"
