"""Entry points for running the streaming jobs on a schedule.

Each job processes the Parquet files that have arrived in the `feed` folder since its last run,
updates its tables in `store` (a folder or a JDBC URL) after every batch, and returns the main one.
Without a feed, it streams the corresponding table in `data_dir`, which also holds static tables.

Checkpoints are kept inside a folder store, or in `spark.checkpoint.dir` for a database store. A job
can be stopped at any point and resumes without losing or duplicating rows. A stream's source cannot
change after its first run. Use a separate store for each concurrent stream.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatbazaar.files import Folder
from chatbazaar.functions.times import hour_label
from chatbazaar.operators.frames import union_with_tag
from chatbazaar.plans.load import Load
from chatbazaar.schemas import (
    ANALYTIC_TABLES,
    API_REQUESTS,
    EXTRACT_LINES,
    LISTINGS,
    MESSAGES,
    Table,
)
from chatbazaar.scratch import application_folder, scratch_path, shared_folder
from chatbazaar.sources.database import (
    create_embedded_database,
    is_jdbc_url,
    is_embedded,
)
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Store, open_store, read_or_empty
from chatbazaar.streaming import etl, listings, messages, routing
from chatbazaar.streaming.feeds import (
    backfill_feed,
    require_same_source,
    read_feed,
    read_line_feed,
)
from chatbazaar.streaming.runtime import Sink

DATABASE_SETTING = "spark.chatbazaar.analytics.url"

_FOLDER_MARKER = "streams_folder"


def stream_etl_run(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Update all thirteen analytic tables from extract lines and return the seller statistics.

    The tables match the output of the batch transform over all lines so far: the version of a
    record with the highest line number is kept, and earlier versions' contributions are retracted.
    Invalid lines are skipped and counted in `stream_progress`. Set `text` for a JSON Lines feed.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, EXTRACT_LINES, etl.track_analytics, text=text
    )
    return _read_report(target, "seller_statistics")


def stream_etl_to_database(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Update the dashboard database from extract lines and return its chat statistics.

    Equivalent to `stream_etl_run` with a JDBC URL as `store`. The URL defaults to
    `spark.chatbazaar.analytics.url`, then to an embedded database in a local Spark process. Each
    batch is upserted in one transaction that leaves other rows unchanged, and each run is audited
    in `etl_runs`.
    """
    url = (
        store
        or spark.conf.get(DATABASE_SETTING, None)
        or create_embedded_database(spark)
    )
    if not is_jdbc_url(url):
        raise ValueError("the store must be a JDBC URL; stream_etl_run fills a folder")
    audit = Load(open_store(spark, url))
    try:
        _run_until_caught_up(
            spark, data_dir, url, feed, EXTRACT_LINES, etl.track_analytics, text=text
        )
    except Exception as error:
        audit.record_failure(error)
        raise
    audit.record_success("streamed the extract lines that had arrived")
    return _read_report(audit.store, "chat_statistics")


def stream_route_envelopes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Route extract lines to one typed table per resource and return line counts per destination.

    Consumers can then read columns instead of parsing JSON. Every line, including duplicates, is
    written to exactly one table. Invalid records go to `rejected` with the rejection reason. Set
    `text` for a JSON Lines feed.
    """
    track = routing.route_envelopes
    target = _run_until_caught_up(
        spark, data_dir, store, feed, EXTRACT_LINES, track, text=text
    )
    return routing.routing_totals(target)


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Ingest the message feed into a deduplicated table.

    Duplicates are detected by message ID, however late they arrive. Deleted messages and messages
    without a timestamp are stored like any other.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.store_each_once
    )
    return target.read(MESSAGES.name)


def stream_daily_messages(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain exact daily message statistics from the message feed.

    The table always equals `daily_message_stats` over the messages so far. A late-arriving message
    updates the day on which it was sent.
    """
    chats = open_tables(spark, data_dir).chats
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.track_daily_messages, chats
    )
    return _read_report(target, "daily_message_stats")


def stream_hourly_and_types(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain message counts by hour of day and by message type, and return their union.

    `dimension` is 'hour', with buckets '00' to '23', or 'type'. Both tables are updated atomically.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.track_hours_and_types
    )
    hourly_counts_df = _read_report(target, "hourly_message_stats").select(
        hour_label(F.col("hour")).alias("bucket"), "total_messages"
    )
    type_counts_df = _read_report(target, "message_type_summary").selectExpr(
        "message_type AS bucket", "total_count AS total_messages"
    )
    return union_with_tag(
        "dimension", {"hour": hourly_counts_df, "type": type_counts_df}
    )


def stream_user_statistics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain message statistics for every active user from the message feed.

    The table always equals `user_statistics` over the messages so far. It is initialized with zeros
    for every user, and each batch upserts only the users who sent messages in it.
    """
    users = open_tables(spark, data_dir).active_users
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.track_user_statistics, users
    )
    return _read_report(target, "user_statistics").drop("is_active", "created_at")


def stream_chat_statistics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain message statistics for every chat from the message feed.

    The table always equals `chat_statistics` over the messages so far. It is initialized with zeros
    for every chat, and each batch upserts only the chats that appear in it.
    """
    chats = open_tables(spark, data_dir).chats
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.track_chat_statistics, chats
    )
    return _read_report(target, "chat_statistics").drop("chat_type", "created_at")


def stream_approx_chat_senders(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Estimate each chat's distinct sender count using bounded state per chat.

    The exact streams keep every message ID in state. This one keeps only a sketch per chat, at the
    cost of about 1% error. The timestamp of the chat's last visible message is exact.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, MESSAGES, messages.track_approx_chat_senders
    )
    return target.read("chat_sender_estimates")


def stream_marketplace_totals(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain running listing totals overall, per seller, per chat and per category.

    Each `scope` and `scope_id` has listing counts by status, total sold value and mean price.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, LISTINGS, listings.track_totals
    )
    return target.read("marketplace_totals")


def stream_daily_marketplace(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain daily listing and sale counts from the listing feed.

    The table always equals `daily_marketplace_stats` over the listings so far.
    """
    target = _run_until_caught_up(
        spark, data_dir, store, feed, LISTINGS, listings.track_daily_marketplace
    )
    return _read_report(target, "daily_marketplace_stats")


def stream_listing_updates(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain listing status and prices from out-of-order partial updates.

    Updates are validated as in `patch_listings`, and rejected ones go to `refused_requests`. A
    listing gets a row with its first accepted update. Each field holds the latest value sent.
    """
    listings_df = open_tables(spark, data_dir).listings
    target = _run_until_caught_up(
        spark, data_dir, store, feed, API_REQUESTS, listings.track_updates, listings_df
    )
    return read_or_empty(target, listings.LISTING_STATE)


def stream_listing_notifications(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Maintain each chat member's count of new-listing notifications.

    A listing counts for everyone who was in its chat when it was created, except the seller.
    Members with a null join time are treated as having always been in the chat. A listing with a
    null creation time produces no notifications.
    """
    members = open_tables(spark, data_dir).chat_members
    target = _run_until_caught_up(
        spark, data_dir, store, feed, LISTINGS, listings.track_notifications, members
    )
    return read_or_empty(target, listings.NOTIFICATIONS)


def _read_report(store: Store, name: str) -> DataFrame:
    return read_or_empty(store, ANALYTIC_TABLES[name]).drop("updated_at")


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    feed: str | None,
    table: Table,
    track: Callable[..., StreamingQuery],
    *static: DataFrame,
    text: bool = False,
) -> Store:
    """Run `track` until all available `table` rows are processed, and return the target store."""
    location = store or scratch_path(spark, "store")
    target = open_store(spark, location)
    work_dir = Folder(spark, f"{_streams_folder(target, location)}/{track.__name__}")
    if feed:
        require_same_source(work_dir, Folder(spark, feed))
        stream_df = (
            read_line_feed(spark, feed) if text else read_feed(spark, feed, table)
        )
    else:
        stream_df = backfill_feed(spark, data_dir, table, work_dir.path)
    track(
        stream_df, *static, Sink(target, f"{work_dir.path}/checkpoint")
    ).awaitTermination()
    return target


def _streams_folder(store: Store, location: str) -> str:
    """Return the root folder for a store's stream checkpoints and working files.

    A database stores its own random folder ID, so a new one never resumes another's streams.
    """
    if not is_jdbc_url(location):
        return f"{location}/_streams"
    if store.mark(_FOLDER_MARKER) is None:
        store.publish([], {_FOLDER_MARKER: secrets.randbits(63)})
    get_parent_folder = application_folder if is_embedded(location) else shared_folder
    return f"{get_parent_folder(store.spark)}/streams-{store.mark(_FOLDER_MARKER)}"
