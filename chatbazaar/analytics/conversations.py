"""Chat sessionization and reply time metrics.

Within a chat, messages are ordered by timestamp, then id. Those with a null timestamp are excluded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.analytics.tallies import count_distinct_messages
from chatbazaar.functions.numbers import floor_div, or_zero
from chatbazaar.functions.times import whole_seconds_between
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import quantiles, with_previous
from chatbazaar.scratch import materialize

QUICK_REPLY_SECONDS = 60


def sessionize_chats(raw_messages: DataFrame, gap: timedelta) -> DataFrame:
    """Split each chat into sessions at periods of inactivity longer than `gap`.

    Messages are grouped into time slots of length `gap`. A slot cannot contain a session boundary,
    so the window runs over slots instead of messages. Its partition size is then bounded by the
    chat's time range rather than its message volume.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("the gap between sessions must be positive")
    time_slot = floor_div(F.unix_micros("sent_at"), gap_micros).alias("slot")
    timestamped_messages = raw_messages.dropna(subset="sent_at")
    first_message = F.min(F.struct("sent_at", "id"))
    slot_counts = count_distinct_messages(
        timestamped_messages, "chat_id", time_slot, "sender_id", first=first_message
    )
    slot_counts = materialize(slot_counts.drop("first_at"))
    chat_window = Window.partitionBy("chat_id").orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(chat_window)
    )
    slot_sessions = (
        slot_counts.groupBy("chat_id", "slot")
        .agg(
            F.min("first.sent_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        .withColumn("is_break", idle_micros > gap_micros)
        .select(
            "chat_id",
            "slot",
            (F.count_if("is_break").over(chat_window) + 1).alias("session_no"),
        )
    )
    return (
        lookup_join(
            slot_counts, slot_sessions, ["chat_id", "slot"], spread_by="sender_id"
        )
        .groupBy("chat_id", "session_no")
        .agg(
            F.min("first.sent_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("messages").alias("n_messages"),
            F.count_distinct("sender_id").alias("n_senders"),
            F.min_by("sender_id", "first").alias("opened_by"),
        )
    )


def find_replies(messages: DataFrame) -> DataFrame:
    """Find messages directly following another sender's, with `replied_to` and `delay` in seconds."""
    timestamped_messages = messages.filter(F.col("sent_at").isNotNull()).select(
        "chat_id", "sent_at", "id", "sender_id"
    )
    return (
        with_previous(
            timestamped_messages,
            ["chat_id"],
            ["sent_at", "id"],
            ["sender_id", "sent_at"],
        )
        .filter(F.col("sender_id") != F.col("previous.sender_id"))
        .select(
            "chat_id",
            "sender_id",
            F.col("previous.sender_id").alias("replied_to"),
            whole_seconds_between("previous.sent_at", "sent_at").alias("delay"),
        )
    )


def compute_chat_reply_times(messages: DataFrame) -> DataFrame:
    """Compute the mean and exact median reply delay per chat.

    The median is computed from a histogram. A chat's delays sum to at most its lifetime of T
    seconds, so there are at most about sqrt(2T) distinct delays regardless of message volume.
    """
    chat_window = Window.partitionBy("chat_id")
    histogram = (
        find_replies(messages)
        .groupBy("chat_id", "delay")
        .count()
        .withColumn("reached", F.sum("count").over(chat_window.orderBy("delay")))
        .withColumn("total", F.sum("count").over(chat_window))
    )
    quick_reply_count = F.when(F.col("delay") <= QUICK_REPLY_SECONDS, F.col("count"))
    return histogram.groupBy("chat_id").agg(
        F.sum("count").alias("replies"),
        (F.sum(F.col("delay") * F.col("count")) / F.sum("count")).alias("mean_seconds"),
        *quantiles("delay", "reached", {"median_seconds": (1, 2)}),
        or_zero(F.sum(quick_reply_count)).alias("within_minute"),
    )
