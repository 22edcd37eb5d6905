"""Backfill jobs that load historical snapshots of an analytic table, then its current state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.analytics import marketplace, messaging
from chatbazaar.analytics.tallies import count_distinct_messages
from chatbazaar.errors import ValidationError
from chatbazaar.functions.times import start_of_day
from chatbazaar.plans.load import SUCCESS, Load
from chatbazaar.schemas import ANALYTIC_TABLES, ETL_RUNS, MARKETPLACE_HISTORY, Table
from chatbazaar.scratch import materialize
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Store, Write, open_store, read_or_empty


def with_load_lineage(table: Table) -> Table:
    """Return a table variant with lineage columns for the first and last load to write each row."""
    columns = {**table.columns, "inserted_in": "int", "written_in": "int"}
    return Table(f"{table.name}_traced", table.key, columns)


def load_sequentially(
    store: Store, table: Table, snapshots: Sequence[DataFrame | None]
) -> DataFrame:
    """Upsert snapshots in order as loads 1, 2, ..., recording lineage, and return the table."""
    for number, df in enumerate(snapshots, start=1):
        merge_with_lineage(store, table, df, number)
    return read_or_empty(store, table)


def merge_with_lineage(
    store: Store, table: Table, df: DataFrame | None, number: int
) -> None:
    """Run one audited upsert that records load lineage. Empty input leaves the table unchanged."""

    def plan_writes(load: Load) -> list[Write]:
        if df is None:
            raise ValidationError(f"there is no result for {table.name}")
        result = materialize(df)
        if result.isEmpty():
            return []
        lineage_df = result.withColumns(
            {"inserted_in": F.lit(number), "written_in": F.lit(number)}
        )
        return [load.merge(table, lineage_df, insert_only=["inserted_in"])]

    Load(store).run(plan_writes)


def record_marketplace_totals(store: Store, listings: DataFrame, run_id: str) -> None:
    """Append one run's totals and audit row to the history. Idempotent per `run_id`."""
    totals = marketplace.marketplace_statistics(
        marketplace.aggregate_listings(listings)
    )
    Load(store, run_id).run(lambda load: [load.add_to_history(totals)])


def load_analytics_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: date = date(2024, 10, 1),
) -> DataFrame:
    """Load user statistics as of a past date, upsert the current ones and return the table.

    Historical active status is not recorded, so the first load includes every user. Users who
    have since become inactive keep their historical row.
    """
    tables = open_tables(spark, data_dir)

    def compute_user_statistics(
        users: DataFrame, message_copies: DataFrame
    ) -> DataFrame:
        pairs = messaging.sender_chat_pairs(
            count_distinct_messages(message_copies, "sender_id", "chat_id")
        )
        return messaging.user_statistics(pairs, users)

    historical_stats = compute_user_statistics(
        _before(tables.users, "created_at", as_of),
        _before(tables.visible_copies, "sent_at", as_of),
    )
    current_stats = compute_user_statistics(tables.active_users, tables.visible_copies)
    table = with_load_lineage(ANALYTIC_TABLES["user_statistics"])
    loaded = load_sequentially(
        open_store(spark, store), table, [historical_stats, current_stats]
    )
    return loaded.drop("is_active", "created_at", "updated_at")


def top_sellers_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: date = date(2023, 10, 1),
) -> DataFrame:
    """Upsert the historical and current top ten sellers; flag those who dropped out as `stale`."""
    tables = open_tables(spark, data_dir)
    snapshots = [
        marketplace.top_sellers(
            marketplace.aggregate_listings(df, "seller_id"), tables.active_users
        )
        for df in (_before(tables.listings, "created_at", as_of), tables.listings)
    ]
    loaded = load_sequentially(
        open_store(spark, store),
        with_load_lineage(ANALYTIC_TABLES["top_sellers"]),
        snapshots,
    )
    is_stale = (F.col("written_in") < len(snapshots)).alias("stale")
    return loaded.select(
        "seller_id", "username", "items_sold", "total_revenue", is_stale
    )


def marketplace_history_append(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: Sequence[date] = (date(2024, 7, 1), date(2024, 10, 1)),
) -> DataFrame:
    """Append historical and current marketplace totals as runs 1, 2, ... and return them.

    The last run is then resubmitted, simulating a scheduler retry after a lost acknowledgement.
    Retrying a successful run is a no-op.
    """
    listings = open_tables(spark, data_dir).listings
    target = open_store(spark, store)
    snapshots = [*(_before(listings, "created_at", day) for day in as_of), listings]
    runs = {str(number): df for number, df in enumerate(snapshots, start=1)}
    for run_id, df in runs.items():
        record_marketplace_totals(target, df, run_id)
    record_marketplace_totals(target, listings, str(len(runs)))
    successful_runs = (
        target.read(ETL_RUNS.name)
        .filter(F.col("status") == SUCCESS)
        .select("id", "status")
    )
    return (
        target.read(MARKETPLACE_HISTORY.name)
        .filter(F.col("run_id").isin(*runs))
        .join(successful_runs, "id")
        .withColumn("run_id", F.col("run_id").try_cast("int"))
        .withColumnRenamed("run_id", "run_no")
        .drop("id", "updated_at")
    )


def _before(df: DataFrame, column: str, day: date) -> DataFrame:
    return df.filter(F.col(column) < start_of_day(day))
