"""Streaming jobs for the new-listing and listing-update feeds. Neither feed contains duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatbazaar.analytics import marketplace
from chatbazaar.analytics.notifications import count_new_listings_per_member
from chatbazaar.functions.numbers import mean_price, to_money_total
from chatbazaar.maintenance.decisions import is_accepted
from chatbazaar.maintenance.ledger import QUARANTINE, refusals
from chatbazaar.maintenance.listings import decide_updates, stored_value
from chatbazaar.operators.keyed import filter_by_ids
from chatbazaar.operators.patching import apply_sent, last_sent
from chatbazaar.schemas import PRICE, Table
from chatbazaar.scratch import materialize
from chatbazaar.stores import Append, Upsert, Write
from chatbazaar.streaming.runtime import (
    MicroBatch,
    Sink,
    start_upsert_stream,
    with_updated_at,
    start,
)
from chatbazaar.streaming.state import RunningTotals

TRACKED_FIELDS = ("status", "price", "current_price")

LISTING_STATE = Table(
    "listing_state",
    key=("item_id",),
    columns={
        "item_id": "bigint",
        "status": "string",
        "price": PRICE,
        "current_price": PRICE,
        "updates_applied": "bigint",
        "last_update_at": "timestamp",
    },
)
NOTIFICATIONS = Table(
    "listing_notifications",
    key=("user_id",),
    columns={
        "user_id": "bigint",
        "new_listings": "bigint",
        "chats_with_news": "bigint",
    },
)

_MERGED_UPDATES = RunningTotals(
    "folded_updates",
    key=("item_id",),
    greatest=("last_update_at", *(f"sent_{field}" for field in TRACKED_FIELDS)),
)
_NEW_LISTING_COUNTS = RunningTotals("news_counts", key=("user_id",))
_CHATS_WITH_NEW_LISTINGS = Table(
    "chats_with_news",
    key=("user_id", "chat_id"),
    columns={"user_id": "bigint", "chat_id": "bigint"},
)


def track_totals(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain `marketplace_totals`: overall (scope 'all', id 0), by seller, chat and category."""
    scopes = {
        "all": F.lit(0).cast("bigint"),
        "seller": F.col("seller_id"),
        "chat": F.col("chat_id"),
        "category": F.col("category_id"),
    }
    scoped_df = (
        feed.withColumns(scopes)
        .unpivot(["status", "price"], list(scopes), "scope", "scope_id")
        .dropna(subset="scope_id")
    )
    totals_df = marketplace.aggregate_listings(scoped_df, "scope", "scope_id").select(
        "scope",
        "scope_id",
        *marketplace.STATUS_COUNTS,
        to_money_total("sold_value").alias("sold_value"),
        mean_price("listed_value", "priced_items").alias("average_price"),
    )
    return start_upsert_stream(
        totals_df, sink, "marketplace_totals", key=["scope", "scope_id"]
    )


def track_daily_marketplace(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain `daily_marketplace_stats` using the same aggregation as the batch job."""
    table_name = "daily_marketplace_stats"
    daily_df = marketplace.daily_marketplace_stats(marketplace.listing_days(feed))
    return start_upsert_stream(
        with_updated_at(table_name, daily_df), sink, table_name, key=["date"]
    )


def track_updates(
    requests: DataFrame, listings: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain the status and prices of updated listings, and quarantine rejected updates.

    Each field is stored with the timestamp of the request that set it, so a late-arriving request
    never overwrites a value set by a newer one.
    """
    state = sink.open_state()
    field_values = {field: stored_value(field) for field in TRACKED_FIELDS}

    def process_batch(batch: MicroBatch) -> None:
        affected_df = filter_by_ids(
            listings.select("id", *TRACKED_FIELDS), batch.rows.select("item_id")
        )
        affected_df = materialize(affected_df)
        # Static listings are never deleted, so any step value sees the same listings.
        decisions_df = decide_updates(
            batch.rows.withColumn("step", F.lit(1)), affected_df
        )
        if not batch.is_in(state):
            merged_updates_df = (
                decisions_df.filter(is_accepted())
                .groupBy("item_id")
                .agg(
                    F.count("*").alias("updates_applied"),
                    F.max("received_at").alias("last_update_at"),
                    *last_sent(field_values, F.struct("received_at", "request_id")),
                )
            )
            batch.publish(
                state,
                [_MERGED_UPDATES.plus(state, merged_updates_df, touched=batch.rows)],
            )
        original_df = affected_df.withColumnRenamed("id", "item_id")
        changed_df = state.last_written(_MERGED_UPDATES.table).join(
            original_df, "item_id"
        )
        current_df = LISTING_STATE.conform(apply_sent(changed_df, TRACKED_FIELDS))
        writes = [
            Upsert(LISTING_STATE.name, current_df, LISTING_STATE.key),
            Append(QUARANTINE, refusals(decisions_df)),
        ]
        batch.publish(sink.store, writes)

    return start(
        requests.filter(F.col("kind") == "update_listing"), sink, process_batch
    )


def track_notifications(
    feed: DataFrame, members: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain per-member counts of new listings and of the distinct chats they appeared in."""
    state = sink.open_state()
    join_keys = list(_CHATS_WITH_NEW_LISTINGS.key)

    def build_state_writes(listings: DataFrame) -> list[Write]:
        counts_df = materialize(count_new_listings_per_member(listings, members))
        new_pairs_df = counts_df.select(*join_keys)
        if _CHATS_WITH_NEW_LISTINGS.name in state.tables():
            new_pairs_df = new_pairs_df.join(
                state.read_keys(_CHATS_WITH_NEW_LISTINGS.name, counts_df, join_keys),
                join_keys,
                "left_anti",
            )
        increments_df = counts_df.drop("chat_id").unionByName(
            new_pairs_df.select("user_id", F.lit(1).alias("chats_with_news")),
            allowMissingColumns=True,
        )
        return [
            Upsert(_CHATS_WITH_NEW_LISTINGS.name, new_pairs_df, join_keys),
            _NEW_LISTING_COUNTS.plus(state, increments_df, touched=counts_df),
        ]

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(state):
            batch.publish(state, build_state_writes(batch.rows))
        changed_df = state.last_written(_NEW_LISTING_COUNTS.table)
        batch.publish(
            sink.store, [Upsert(NOTIFICATIONS.name, changed_df, NOTIFICATIONS.key)]
        )

    return start(
        feed.select("id", "seller_id", "chat_id", "created_at"), sink, process_batch
    )
