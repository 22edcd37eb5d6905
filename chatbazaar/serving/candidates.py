"""Listing candidates: visible text messages in group chats that senders could turn into listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.cleaning import draft_description
from chatbazaar.operators.joins import lookup_join
from chatbazaar.sources.tables import chats_of_type, visible_text_messages


def listing_candidates(
    raw_messages: DataFrame, chats: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated candidate messages with a draft description.

    If `listings` is provided, messages that already have a listing are excluded.
    """
    text_messages = visible_text_messages(raw_messages)
    if listings is not None:
        # Run the anti join first, while the messages are still partitioned by id.
        listed_ids = listings.select(F.col("message_id").alias("id")).distinct()
        text_messages = text_messages.join(listed_ids, "id", "left_anti")
    group_chats = chats_of_type(chats, "group")
    group_messages = lookup_join(
        text_messages,
        group_chats,
        "chat_id",
        spread_by="id",
        how="left_semi",
        profile=raw_messages,
    )
    return group_messages.select(
        F.col("id").alias("message_id"),
        "sender_id",
        "chat_id",
        "sent_at",
        draft_description(F.col("content")).alias("draft_description"),
    )
