"""Message counts (tallies): the partial aggregates used as input to all message count metrics.

Each row represents one or more messages grouped by a subset of `sender_id`, `chat_id`, `date`,
`weekday`, `hour` and `message_type`. It holds their count, `messages`, and their min and max
timestamps, `first_at` and `last_at`. Multiple rows may share the same dimension values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.labels import message_type_label
from chatbazaar.functions.times import utc_date, utc_hour

DIMENSIONS = ("sender_id", "chat_id", "date", "weekday", "hour", "message_type")

_WORD_BITS = 6


def to_message_counts(messages: DataFrame) -> DataFrame:
    """Convert each row to a message count of 1, without deduplicating. Supports streaming input."""
    return messages.withColumns(
        {
            "date": utc_date("sent_at"),
            "weekday": F.weekday(utc_date("sent_at")),
            "hour": utc_hour("sent_at"),
            "message_type": message_type_label("message_type"),
            "messages": F.lit(1),
            "first_at": F.col("sent_at"),
            "last_at": F.col("sent_at"),
        }
    )


def count_distinct_messages(
    raw_messages: DataFrame, *dimensions: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute partial message counts by the given dimensions, deduplicating ids with bitmaps.

    Dropping duplicates by id would shuffle every message and lose data locality. Instead, each
    range of 64 consecutive ids shares a 64-bit bitmap, in which duplicates set the same bit. Ids are
    assigned in time order, so map-side aggregation combines many messages before the shuffle, and
    every group stays small.

    `extra_aggs` are additional aggregates that must be duplicate-insensitive, such as a minimum.
    """
    bitmap_bucket = F.shiftright("id", _WORD_BITS).alias("_word")
    bitmask = F.expr(f"shiftleft(1L, CAST(pmod(id, {2**_WORD_BITS}) AS int))")
    return (
        to_message_counts(raw_messages)
        .groupBy(bitmap_bucket, *dimensions)
        .agg(
            F.bit_count(F.bit_or(bitmask)).alias("messages"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .drop("_word")
    )


def merge_message_counts(
    message_counts: DataFrame, *dimensions: Column | str
) -> DataFrame:
    """Merge partial message counts into one row per combination of the given dimensions."""
    return message_counts.groupBy(*dimensions).agg(
        F.sum("messages").alias("messages"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
