"""Message activity by user, chat, day, hour, weekday and type.

Inputs are message counts (see `chatbazaar.analytics.tallies`). Callers apply visibility filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.analytics.tallies import merge_message_counts
from chatbazaar.functions.labels import WEEKDAYS, chat_label, weekday_label
from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.frames import pad_groups
from chatbazaar.operators.ordering import top_n


def sender_chat_pairs(tallies: DataFrame) -> DataFrame:
    """Aggregate message counts to one row per sender and chat."""
    return merge_message_counts(tallies, "sender_id", "chat_id")


def presence(tallies: DataFrame, period: str) -> DataFrame:
    """Count messages by period ('date' or 'weekday'), `role` (sender or chat) and `member` id."""
    return (
        tallies.filter(F.col(period).isNotNull())
        .unpivot([period, "messages"], ["sender_id", "chat_id"], "role", "member")
        .groupBy(period, "role", "member")
        .agg(F.sum("messages").alias("messages"))
    )


def hour_type_counts(tallies: DataFrame) -> DataFrame:
    """Count messages by hour of day (null if the timestamp is null) and type."""
    return tallies.groupBy("hour", "message_type").agg(
        F.sum("messages").alias("messages")
    )


def aggregate_activity(pairs: DataFrame, group_key: str) -> DataFrame:
    """Aggregate activity counts and first/last timestamps by 'sender_id' or 'chat_id', as `id`."""
    return pairs.groupBy(F.col(group_key).alias("id")).agg(
        F.sum("messages").alias("messages"),
        F.count("sender_id").alias("senders"),
        F.count("chat_id").alias("chats"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def user_statistics(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Return activity metrics for all given users, including those with no messages."""
    return describe_users(aggregate_activity(pairs, "sender_id"), users)


def chat_statistics(pairs: DataFrame, chats: DataFrame) -> DataFrame:
    """Return activity metrics for all given chats, including those with no messages."""
    return describe_chats(aggregate_activity(pairs, "chat_id"), chats)


def describe_users(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Build `user_statistics` rows for `users` from totals in the `aggregate_activity` format."""
    return users.join(totals, "id", "left").select(
        F.col("id").alias("user_id"),
        "username",
        or_zero("messages").alias("total_messages_sent"),
        or_zero("chats").alias("chats_participated"),
        F.col("last_at").alias("last_message_date"),
        "is_active",
        "created_at",
    )


def describe_chats(totals: DataFrame, chats: DataFrame) -> DataFrame:
    """Build `chat_statistics` rows for `chats` from totals in the `aggregate_activity` format."""
    return chats.join(totals, "id", "left").select(
        F.col("id").alias("chat_id"),
        chat_label("name").alias("chat_name"),
        "chat_type",
        or_zero("messages").alias("total_messages"),
        or_zero("senders").alias("unique_senders"),
        F.col("first_at").alias("first_message_date"),
        F.col("last_at").alias("last_message_date"),
        "created_at",
    )


def filter_non_private_chats(chats: DataFrame) -> DataFrame:
    """Return chats that count as group traffic: any non-null type other than exactly 'private'."""
    return chats.filter(F.col("chat_type") != "private")


def daily_message_stats(daily: DataFrame, chats: DataFrame) -> DataFrame:
    """Count messages, senders and chats per day, split into private and group traffic.

    Messages count as private if the chat is missing or has a null type. The type is joined per
    chat and day rather than per message, so a large chat does not become a hot key.
    """
    group_chats = filter_non_private_chats(chats).selectExpr(
        "id AS member", "true AS is_group"
    )
    is_chat_row = _is_known_member("chat_id")
    return (
        daily.join(group_chats, "member", "left")
        .groupBy("date")
        .agg(
            _sum_messages_where(F.col("role") == "chat_id").alias("total_messages"),
            F.count_if(_is_known_member("sender_id")).alias("unique_users"),
            F.count_if(is_chat_row).alias("unique_chats"),
            _sum_messages_where(is_chat_row & F.col("is_group").isNull()).alias(
                "private_messages"
            ),
            _sum_messages_where(is_chat_row & F.col("is_group")).alias(
                "group_messages"
            ),
        )
    )


def weekday_message_stats(weekly: DataFrame) -> DataFrame:
    """Count messages, senders and chats per weekday (Monday = 0). Always returns seven rows."""
    return (
        pad_groups(weekly, "weekday", WEEKDAYS)
        .groupBy("weekday")
        .agg(
            weekday_label(F.col("weekday")).alias("weekday_name"),
            _sum_messages_where(F.col("role") == "chat_id").alias("total_messages"),
            F.count_if(_is_known_member("sender_id")).alias("unique_users"),
            F.count_if(_is_known_member("chat_id")).alias("unique_chats"),
        )
    )


def hourly_message_stats(counts: DataFrame) -> DataFrame:
    """Count messages per hour of day, omitting hours with no messages."""
    hourly_counts = counts.filter(F.col("hour").isNotNull())
    return hourly_counts.groupBy("hour").agg(F.sum("messages").alias("total_messages"))


def message_type_summary(counts: DataFrame) -> DataFrame:
    """Count messages per type, including those with a null timestamp."""
    return counts.groupBy("message_type").agg(F.sum("messages").alias("total_count"))


def top_message_senders(tallies: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` senders in `users` by message count, breaking ties by lowest id."""
    totals = tallies.groupBy(F.col("sender_id").alias("user_id")).agg(
        F.sum("messages").alias("total_messages")
    )
    user_totals = users.select(F.col("id").alias("user_id"), "username").join(
        totals, "user_id"
    )
    return top_n(user_totals, [F.desc("total_messages"), "user_id"], n)


def _is_known_member(role: str) -> Column:
    return (F.col("role") == role) & F.col("member").isNotNull()


def _sum_messages_where(condition: Column) -> Column:
    return or_zero(F.sum(F.when(condition, F.col("messages"))))
