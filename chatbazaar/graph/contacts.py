"""Connected components of private contacts, and hop distances through shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.analytics.marketplace import is_sold
from chatbazaar.operators.components import connected_components
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join, chain_lookup_joins, repeated_lookups
from chatbazaar.operators.ordering import top_n
from chatbazaar.scratch import materialize
from chatbazaar.sources.tables import chats_of_type


def filter_valid_memberships(
    memberships: DataFrame,
    users: DataFrame,
    chats: DataFrame,
    chat_type: str | None = None,
) -> DataFrame:
    """Keep memberships whose user and chat exist, optionally restricted to one chat type.

    Users and chats grow with the memberships, so their ids are shuffled and never broadcast.
    """
    chat_ids = (
        chats_of_type(chats, chat_type)
        if chat_type
        else chats.select("id").toDF("chat_id")
    )
    lookups = [("chat_id", chat_ids), ("user_id", select_user_ids(users))]
    key_cols = ["user_id", "chat_id"]
    return chain_lookup_joins(
        memberships, lookups, spread_by=key_cols, how="left_semi", broadcast=False
    )


def select_user_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"))


def find_user_components(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each user's connected component, treating a shared chat as an edge."""
    memberships = materialize(memberships.select("user_id", "chat_id"))
    hubs = memberships.groupBy("chat_id").agg(F.min("user_id").alias("hub"))
    edges = lookup_join(memberships, hubs, "chat_id", spread_by="user_id").select(
        "user_id", "hub"
    )
    return connected_components(select_user_ids(users), edges).withColumnRenamed(
        "node", "user_id"
    )


def get_top_seller_ids(users: DataFrame, listings: DataFrame, n: int) -> DataFrame:
    """Return the `user_id` of the top `n` existing users by sales, breaking ties by lowest id."""
    sales = (
        listings.filter(is_sold()).groupBy(F.col("seller_id").alias("user_id")).count()
    )
    valid_sellers = sales.join(select_user_ids(users), "user_id", "left_semi")
    return top_n(valid_sellers, [F.desc("count"), "user_id"], n).select("user_id")


def compute_hop_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each reachable user's `hops` to the nearest `source`, breaking ties by lowest id.

    Runs a breadth-first search that crosses one chat per iteration. A neighbour of the frontier can
    only have been visited in the current or previous level, so older levels are not rescanned.
    """
    memberships = materialize(memberships.select("user_id", "chat_id"))
    min_source = F.min("source").alias("source")
    levels = [materialize(sources.select("user_id", F.col("user_id").alias("source")))]
    with (
        repeated_lookups(memberships, "user_id", spread_by="chat_id") as lookup_chats,
        repeated_lookups(memberships, "chat_id", spread_by="user_id") as lookup_members,
    ):
        while not levels[-1].isEmpty():
            frontier_chats = lookup_chats(levels[-1]).groupBy("chat_id").agg(min_source)
            neighbours = (
                lookup_members(frontier_chats).groupBy("user_id").agg(min_source)
            )
            levels.append(
                materialize(
                    neighbours.join(union_by_name(levels[-2:]), "user_id", "left_anti")
                )
            )
    return union_by_name(
        level.select("user_id", F.lit(hops).alias("hops"), "source")
        for hops, level in enumerate(levels)
    )
