"""Run streaming queries with exactly-once micro-batch writes to a store.

After a crash, Spark replays the unfinished batch. To make writes idempotent, the store commits
the batch id together with the rows, and batches that are already committed are skipped.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatbazaar.files import Folder
from chatbazaar.operators.frames import empty_like, single_row_df
from chatbazaar.schemas import ANALYTIC_TABLES, Table
from chatbazaar.scratch import materialize, scratch_scope
from chatbazaar.session import is_configured, overridden
from chatbazaar.stores import (
    REMOVED,
    Append,
    FolderStore,
    Replace,
    Store,
    Upsert,
    Write,
)

log = logging.getLogger(__name__)

BATCH_PROGRESS = Table(
    "stream_progress",
    key=("stream", "batch_id"),
    columns={
        "stream": "string",
        "batch_id": "bigint",
        "n_rows": "bigint",
        "rejected": "bigint",
        "seconds": "double",
    },
)

# A query copies the session config on startup, so queries must not start concurrently.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Sink:
    """The output store, checkpoint location and trigger interval of a stream.

    With an `interval`, such as '5 minutes', the stream runs until it is stopped. Without one it
    processes the available files and then terminates.
    """

    store: Store
    checkpoint: str
    interval: str | None = None

    def begin_with(self, table: str, initial_df: DataFrame, key: Sequence[str]) -> None:
        """Overwrite a table with its initial rows, unless the stream is resuming from a checkpoint."""
        if not Folder(self.store.spark, self.checkpoint).has("metadata"):
            self.store.publish([Replace(table, initial_df, key)])

    def open_state(self) -> FolderStore:
        """Open the stream's internal state tables, which share its checkpoint's lifecycle."""
        return FolderStore(self.store.spark, f"{self.checkpoint}/tables")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with its stream id, batch id, start time and materialized rows."""

    stream: str
    number: int
    started: float
    rows: DataFrame

    def is_in(self, store: Store) -> bool:
        last_batch_id = store.mark(f"batch:{self.stream}")
        return last_batch_id is not None and self.number <= last_batch_id

    def publish(
        self, store: Store, writes: Sequence[Write], rejected: Column | None = None
    ) -> None:
        """Commit this batch's writes. If a `rejected` predicate is given, also record batch metrics."""
        progress_fn = None if rejected is None else lambda: self._progress(rejected)
        store.publish(writes, {f"batch:{self.stream}": self.number}, last=progress_fn)

    def _progress(self, rejected: Column) -> Write:
        counts_df = self.rows.agg(
            F.count("*").alias("n_rows"), F.count_if(rejected).alias("rejected")
        )
        metrics = {"batch_id": self.number, **counts_df.first().asDict()}
        metrics["seconds"] = time.monotonic() - self.started
        log.info(
            "batch %(batch_id)d: %(n_rows)d rows, %(rejected)d bad, %(seconds).1f s",
            metrics,
        )
        progress_df = single_row_df(
            self.rows.sparkSession, stream=self.stream, **metrics
        )
        return Append(BATCH_PROGRESS.name, BATCH_PROGRESS.conform(progress_df))


def start(
    stream_df: DataFrame,
    sink: Sink,
    process_batch: Callable[[MicroBatch], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start a query in update mode, calling `process_batch` for each batch not yet in the store.

    Each batch is first transformed by `prepare` and materialized. This evaluates stateful
    operators exactly once, even for a replayed batch, whose state still has to be committed.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        stream_id = json.loads(Folder(spark, sink.checkpoint).read_text("metadata"))[
            "id"
        ]
        with scratch_scope(spark):
            materialized_df = materialize(prepare(batch_df), partition_by, reader=spark)
            batch = MicroBatch(stream_id, batch_id, start_time, materialized_df)
            if not batch.is_in(sink.store):
                process_batch(batch)

    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _start_lock, overridden(spark, _state_store_settings(spark)):
        return writer.option("checkpointLocation", sink.checkpoint).start()


def start_upsert_stream(
    aggregate_df: DataFrame, sink: Sink, table: str, key: Sequence[str]
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting each batch's changed rows."""
    sink.begin_with(table, empty_like(aggregate_df), key)
    insert_only_cols = [name for name in aggregate_df.columns if name == "updated_at"]

    def process_batch(batch: MicroBatch) -> None:
        batch.publish(sink.store, [Upsert(table, batch.rows, key, insert_only_cols)])

    return start(aggregate_df, sink, process_batch)


def with_updated_at(table: str, df: DataFrame) -> DataFrame:
    """Set `updated_at` to the current timestamp and conform to the analytic table's schema."""
    tombstone_cols = [REMOVED] if REMOVED in df.columns else []
    timestamped_df = df.withColumn("updated_at", F.current_timestamp())
    return ANALYTIC_TABLES[table].conform(timestamped_df, *tombstone_cols)


def report_upsert(table: str, updates_df: DataFrame) -> Upsert:
    """Build an upsert into an analytic table that preserves `updated_at` on existing rows."""
    return Upsert(
        table,
        with_updated_at(table, updates_df),
        ANALYTIC_TABLES[table].key,
        ["updated_at"],
    )


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the user has not configured.

    State grows with the stream's history, so RocksDB keeps it on disk rather than on the executor
    heap, and changelog checkpointing uploads only each batch's changes.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }
    return {
        key: value for key, value in defaults.items() if not is_configured(spark, key)
    }
