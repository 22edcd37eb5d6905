"""Load stage: merge results into the analytic store and record an audit trail."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.frames import single_row_df, union_with_tag, pad_groups
from chatbazaar.operators.joins import anti_join
from chatbazaar.schemas import ANALYTIC_TABLES, ETL_RUNS, MARKETPLACE_HISTORY, Table
from chatbazaar.scratch import materialize, scratch_scope
from chatbazaar.session import run_concurrently
from chatbazaar.stores import Append, Replace, Store, Upsert, Write

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILURE = "failed"
SERIAL_MARKER = "last_serial"

# The control total column of each analytic table, which sums to its contributing input row count.
CONTROL_COLUMNS = {
    "user_statistics": "total_messages_sent",
    "chat_statistics": "total_messages",
    "daily_message_stats": "total_messages",
    "hourly_message_stats": "total_messages",
    "weekday_message_stats": "total_messages",
    "message_type_summary": "total_count",
    "marketplace_statistics": "total_items",
    "top_sellers": "items_sold",
    "category_statistics": "total_items",
    "seller_statistics": "total_items_listed",
    "chat_marketplace_stats": "total_items",
    "daily_marketplace_stats": "items_listed",
    "seller_category_stats": "sellers_count",
}


def now() -> datetime:
    return datetime.now(timezone.utc)


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"{now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass
class Load:
    """A single audited load into a store. Each run id succeeds at most once."""

    store: Store
    run_id: str = field(default_factory=new_run_id)
    started_at: datetime = field(default_factory=now)

    def run(self, plan: Callable[[Load], Sequence[Write]]) -> None:
        """Publish the writes returned by `plan` together with a success row in `etl_runs`.

        On error, only a failure row is published. This is a no-op if the run id has already
        succeeded.
        """
        if self.has_succeeded():
            return
        try:
            with scratch_scope(self.store.spark):
                self.commit(plan(self))
        except Exception as error:
            self.record_failure(error)
            raise

    def commit(self, writes: Sequence[Write]) -> None:
        table_names = ", ".join(write.table for write in writes) or "nothing"
        self._publish(writes, SUCCESS, f"wrote {table_names}")

    def has_succeeded(self) -> bool:
        if ETL_RUNS.name not in self.store.tables():
            return False
        audit_rows = self.store.read(ETL_RUNS.name).filter(
            F.col("run_id") == self.run_id
        )
        return not audit_rows.filter(F.col("status") == SUCCESS).isEmpty()

    def record_success(self, notes: str) -> None:
        """Record success for a run that published its own tables, such as a streaming job."""
        self._publish([], SUCCESS, notes)

    def record_failure(self, error: Exception) -> None:
        """Record a failed run. Store errors are only logged, to avoid masking the original one."""
        try:
            self._publish(
                [], FAILURE, f"{type(error).__name__}: {error}".splitlines()[0]
            )
        except Exception:
            log.exception("could not record the failure of run %s", self.run_id)

    def merge(
        self, table: Table, df: DataFrame, insert_only: Sequence[str] = ()
    ) -> Write:
        """Build an upsert on the table's key. `updated_at` keeps each row's original insert time.

        Only new or changed rows are written.
        """
        changes = self._stamped(table, df)
        immutable_cols = ["updated_at", *insert_only]
        if table.name in self.store.tables():
            compare_cols = [
                name for name in table.columns if name not in immutable_cols
            ]
            changes = materialize(
                anti_join(changes, self.store.read(table.name), compare_cols)
            )
        return Upsert(table.name, changes, table.key, immutable_cols)

    def replace(self, table: Table, df: DataFrame) -> Write:
        """Build a write that overwrites the entire table with `df`."""
        return Replace(table.name, self._stamped(table, df), table.key)

    def add_to_history(self, totals: DataFrame, keep_history: bool = True) -> Write:
        """Build a write that appends the run's marketplace totals, keyed by its audit row id.

        If `keep_history` is false, the history table is overwritten instead.
        """
        row = totals.withColumns(
            {"id": F.lit(self._serial()), "run_id": F.lit(self.run_id)}
        )
        if not keep_history:
            return self.replace(MARKETPLACE_HISTORY, row)
        return Append(MARKETPLACE_HISTORY.name, self._stamped(MARKETPLACE_HISTORY, row))

    def all_tables(
        self,
        results: Mapping[str, DataFrame],
        rebuild: bool = False,
        keep_history: bool = True,
    ) -> list[Write]:
        """Build the writes for the twelve keyed tables and the history table.

        Keyed tables are upserted, or overwritten if `rebuild` is set.
        """
        missing = sorted(set(ANALYTIC_TABLES) - set(results))
        if missing:
            raise ValidationError(f"there is no result for {', '.join(missing)}")

        def build_write(table: Table, df: DataFrame) -> Write:
            if table is MARKETPLACE_HISTORY:
                return self.add_to_history(df, keep_history)
            return self.replace(table, df) if rebuild else self.merge(table, df)

        tasks = [
            partial(build_write, t, results[name])
            for name, t in ANALYTIC_TABLES.items()
        ]
        return run_concurrently(self.store.spark, tasks)

    def _stamped(self, table: Table, df: DataFrame | None) -> DataFrame:
        if df is None:
            raise ValidationError(f"there is no result for {table.name}")
        return table.conform(df.withColumn("updated_at", F.lit(self.started_at)))

    def _serial(self) -> int:
        return (self.store.mark(SERIAL_MARKER) or 0) + 1

    def _publish(self, writes: Sequence[Write], status: str, notes: str) -> None:
        audit_id = self._serial()

        def build_audit_write() -> Write:
            row = single_row_df(
                self.store.spark,
                id=audit_id,
                run_id=self.run_id,
                started_at=self.started_at,
                finished_at=now(),
                status=status,
                notes=notes,
            )
            return Append(ETL_RUNS.name, ETL_RUNS.conform(row))

        self.store.publish(writes, {SERIAL_MARKER: audit_id}, last=build_audit_write)
        log.info("run %s: %s, %s", self.run_id, status, notes)


def control_totals(store: Store) -> DataFrame:
    """Return each stored analytic table's row count and the number of input rows it aggregates."""

    def get_partial_counts(name: str) -> DataFrame:
        df = store.read(name)
        column = CONTROL_COLUMNS[name]
        if name == MARKETPLACE_HISTORY.name:
            return df.agg(
                F.count("*").alias("rows"), F.max_by(column, "id").alias("counted")
            )
        return df.select(F.lit(1).alias("rows"), F.col(column).alias("counted"))

    table_names = [name for name in store.tables() if name in CONTROL_COLUMNS]
    counts = union_with_tag(
        "table_name", {name: get_partial_counts(name) for name in table_names}
    )
    return (
        pad_groups(counts, "table_name", table_names)
        .groupBy("table_name")
        .agg(
            or_zero(F.sum("rows")).alias("row_count"),
            or_zero(F.sum("counted")).alias("counted"),
        )
    )
