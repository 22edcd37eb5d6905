"""Streaming jobs over the message feed, which contains duplicate and out-of-order rows.

Stateful deduplication emits only first occurrences: new messages, and senders or chats that are
new for a report's grouping key. These rows are then aggregated into running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatbazaar.analytics import messaging
from chatbazaar.analytics.estimates import build_hll_sketch
from chatbazaar.analytics.tallies import to_message_counts
from chatbazaar.operators.frames import empty_like, union_by_name
from chatbazaar.operators.keyed import filter_by_ids
from chatbazaar.schemas import ANALYTIC_TABLES, MESSAGES
from chatbazaar.sources.tables import is_visible, deduplicate_messages
from chatbazaar.stores import Append
from chatbazaar.streaming.runtime import (
    MicroBatch,
    Sink,
    start_upsert_stream,
    report_upsert,
    with_updated_at,
    start,
)
from chatbazaar.streaming.state import RunningTotals, first_seen


@dataclass(frozen=True)
class _StreamingReport:
    """An analytic table updated incrementally from running totals of the same name.

    `gains` maps a batch's first occurrences to deltas; `describe` maps updated totals to report rows.
    """

    totals: RunningTotals
    gains: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df


def store_each_once(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate the feed and append each message to `messages` exactly once.

    Only ids are kept in state. Full rows bypass the state store and are filtered by each batch's new ids.
    """
    new_ids_df = first_seen(feed.select(F.col("id").alias("new_id")))
    sink.begin_with(MESSAGES.name, empty_like(feed), MESSAGES.key)

    def process_batch(batch: MicroBatch) -> None:
        deduplicated_df = deduplicate_messages(
            batch.rows.filter("new_id IS NULL").drop("new_id")
        )
        new_messages_df = filter_by_ids(deduplicated_df, batch.rows.select("new_id"))
        batch.publish(sink.store, [Append(MESSAGES.name, new_messages_df)])

    return start(union_by_name([feed, new_ids_df]), sink, process_batch)


def track_user_statistics(
    feed: DataFrame, users: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `user_statistics`, initialized with one row per user in the static `users` table."""
    pair_cols = ("sender_id", "chat_id")
    return _track_activity(
        feed, sink, "user_statistics", pair_cols, messaging.describe_users, users
    )


def track_chat_statistics(
    feed: DataFrame, chats: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `chat_statistics`, initialized with one row per chat in the static `chats` table."""
    pair_cols = ("chat_id", "sender_id")
    return _track_activity(
        feed, sink, "chat_statistics", pair_cols, messaging.describe_chats, chats
    )


def track_daily_messages(
    feed: DataFrame, chats: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `daily_message_stats`. A chat's type is looked up once per day and batch."""
    group_chats_df = messaging.filter_non_private_chats(chats).selectExpr(
        "id AS chat_id", "true AS is_group"
    )
    group_messages = F.when(F.col("is_group"), F.col("messages")).otherwise(0)

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("date", "chat_id")
            .agg(
                *(F.sum(name).alias(name) for name in ("messages", "senders", "chats"))
            )
            .join(group_chats_df, "chat_id", "left")
            .select(
                "date",
                F.col("messages").alias("total_messages"),
                F.col("senders").alias("unique_users"),
                F.col("chats").alias("unique_chats"),
                (F.col("messages") - group_messages).alias("private_messages"),
                group_messages.alias("group_messages"),
            )
        )

    timestamped_df = feed.dropna(subset="sent_at")
    first_seen_df = _first_occurrences(
        timestamped_df, ["date", "chat_id"], ["date", "sender_id"], ["date", "chat_id"]
    )
    totals = RunningTotals("daily_message_stats", key=("date",))
    return _start_report_stream(
        first_seen_df, sink, [_StreamingReport(totals, compute_deltas)]
    )


def track_hours_and_types(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain `hourly_message_stats` and `message_type_summary` from one pass over the feed."""
    hourly_report = _StreamingReport(
        RunningTotals("hourly_message_stats", key=("hour",)),
        messaging.hourly_message_stats,
    )
    type_report = _StreamingReport(
        RunningTotals("message_type_summary", key=("message_type",)),
        messaging.message_type_summary,
    )
    return _start_report_stream(
        _first_occurrences(feed, ["hour", "message_type"]),
        sink,
        [hourly_report, type_report],
    )


def track_approx_chat_senders(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain `chat_sender_estimates` with a bounded HLL sketch per chat and no per-message state."""
    estimates_df = (
        feed.filter(is_visible())
        .groupBy("chat_id")
        .agg(
            F.hll_sketch_estimate(build_hll_sketch("sender_id")).alias(
                "unique_senders"
            ),
            F.max("sent_at").alias("last_message_date"),
        )
    )
    return start_upsert_stream(
        estimates_df, sink, "chat_sender_estimates", key=["chat_id"]
    )


def _first_occurrences(
    feed: DataFrame, detail_cols: Sequence[str], *column_pairs: Sequence[str]
) -> DataFrame:
    """Return the first occurrence of each visible message (with `detail_cols`) and each value pair.

    Message rows set `messages` to 1. Pair rows set `senders` to 1 if `sender_id` is not null, and
    `chats` to 1 if `chat_id` is not null.
    """
    counts_df = to_message_counts(feed.filter(is_visible()))
    first_seen_df = first_seen(
        union_by_name(
            counts_df.select(*columns)
            for columns in (["id", *detail_cols], *column_pairs)
        )
    )
    is_pair = F.col("id").isNull()
    conditions = {"messages": ~is_pair}
    if column_pairs:
        conditions["senders"] = is_pair & F.col("sender_id").isNotNull()
        conditions["chats"] = is_pair & F.col("chat_id").isNotNull()
    return first_seen_df.withColumns(
        {name: condition.cast("bigint") for name, condition in conditions.items()}
    )


def _track_activity(
    feed: DataFrame,
    sink: Sink,
    table: str,
    pair_cols: tuple[str, str],
    build_report: Callable[[DataFrame, DataFrame], DataFrame],
    entities_df: DataFrame,
) -> StreamingQuery:
    """Maintain activity totals grouped by `pair_cols[0]`, with a distinct count of `pair_cols[1]`."""
    key = pair_cols[0]
    first_seen_df = _first_occurrences(feed, [key, "sent_at"], pair_cols)

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        timestamp_exprs = ("sent_at AS first_at", "sent_at AS last_at")
        return batch_df.selectExpr(
            key, "messages", "senders", "chats", *timestamp_exprs
        )

    def build_updated_rows(totals_df: DataFrame) -> DataFrame:
        return build_report(
            totals_df.withColumnRenamed(key, "id"),
            filter_by_ids(entities_df, totals_df.select(key)),
        )

    empty_totals_df = compute_deltas(empty_like(first_seen_df)).withColumnRenamed(
        key, "id"
    )
    initial_df = with_updated_at(table, build_report(empty_totals_df, entities_df))
    sink.begin_with(table, initial_df, ANALYTIC_TABLES[table].key)
    totals = RunningTotals(table, (key,), least=("first_at",), greatest=("last_at",))
    return _start_report_stream(
        first_seen_df,
        sink,
        [_StreamingReport(totals, compute_deltas, build_updated_rows)],
    )


def _start_report_stream(
    first_seen_df: DataFrame, sink: Sink, reports: Sequence[_StreamingReport]
) -> StreamingQuery:
    state = sink.open_state()

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(state):
            state_writes = [
                r.totals.plus(state, r.gains(batch.rows), batch.rows) for r in reports
            ]
            batch.publish(state, state_writes)
        updates = {
            r.totals.table: r.describe(state.last_written(r.totals.table))
            for r in reports
        }
        batch.publish(
            sink.store, [report_upsert(*update) for update in updates.items()]
        )

    return start(first_seen_df, sink, process_batch)
