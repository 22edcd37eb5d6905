"""New listing counts for notifying chat members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import running_sum


def count_new_listings_per_member(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Count the `new_listings` posted by other users since each member joined each chat.

    Joining every listing to every member would be quadratic for large groups. Instead, listing and
    membership events are unioned into one timeline per chat, sorted by descending timestamp. A
    member's count is the running total of listings at their `joined_at`, minus their own listings.
    """
    timestamped_listings = listings.filter(F.col("created_at").isNotNull())
    chats_with_listings = timestamped_listings.select("chat_id").distinct()
    eligible_members = lookup_join(
        members, chats_with_listings, "chat_id", spread_by="user_id", how="left_semi"
    )
    timeline = union_by_name(
        [
            timestamped_listings.groupBy(
                "chat_id", F.col("created_at").alias("at")
            ).count(),
            eligible_members.select(
                "chat_id", F.col("joined_at").alias("at"), "user_id"
            ),
        ]
    )
    order_by = [F.desc_nulls_last("at"), F.asc_nulls_first("user_id")]
    running_totals = running_sum(
        timeline, ["chat_id"], order_by, or_zero("count"), "seen"
    )
    user_listings = timestamped_listings.select(
        "id", "chat_id", F.col("seller_id").alias("user_id"), "created_at"
    )
    own_listing_counts = (
        lookup_join(
            user_listings, members, ["user_id", "chat_id"], spread_by="id", how="inner"
        )
        .filter(
            F.col("joined_at").isNull() | (F.col("joined_at") <= F.col("created_at"))
        )
        .groupBy("user_id", "chat_id")
        .agg(F.count("*").alias("own"))
    )
    return (
        running_totals.filter(F.col("user_id").isNotNull())
        .join(own_listing_counts, ["user_id", "chat_id"], "left")
        .select(
            "user_id", "chat_id", (F.col("seen") - or_zero("own")).alias("new_listings")
        )
        .filter(F.col("new_listings") > 0)
    )
