"""Denormalized detail views, with related records nested as structs and arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import parse_string_array
from chatbazaar.functions.labels import message_type_label
from chatbazaar.operators.joins import lookup_join, chain_lookup_joins
from chatbazaar.operators.paging import MAX_PAGE_SIZE, paginate
from chatbazaar.schemas import DETAIL_DOCUMENTS
from chatbazaar.scratch import materialize
from chatbazaar.sources.tables import Tables, messages_by_id, distinct_message_rows


def chat_with_members(
    chats: DataFrame,
    members: DataFrame,
    users: DataFrame,
    user_fields: Sequence[str] = ("username", "is_active"),
) -> DataFrame:
    """Return each chat with an array of its members that exist in `users`, sorted by id.

    A chat's entire member list must fit in a single row. For groups with many millions of
    members, use `lists.chat_member_pages`.
    """
    user_lookup = _nest_as_struct(users, "user_id", "member", user_fields)
    members_by_chat = (
        lookup_join(members, user_lookup, "user_id", spread_by="chat_id", how="inner")
        .groupBy("chat_id")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    members_or_empty = F.coalesce("members", F.array())
    return (
        chats.withColumnRenamed("id", "chat_id")
        .join(members_by_chat, "chat_id", "left")
        .select(
            "chat_id",
            "name",
            "chat_type",
            F.array_size(members_or_empty).cast("bigint").alias("member_count"),
            members_or_empty.alias("members"),
        )
    )


def message_with_sender(
    raw_messages: DataFrame,
    users: DataFrame,
    user_fields: Sequence[str] = ("username", "full_name", "is_active"),
) -> DataFrame:
    """Return deduplicated messages with a `sender` struct, which is null if the user is missing."""
    senders = _nest_as_struct(users, "sender_id", "sender", user_fields)
    messages = raw_messages.distinct()
    return lookup_join(
        messages, senders, "sender_id", spread_by="id", profile=raw_messages
    ).select(
        "id",
        "chat_id",
        "sender_id",
        "content",
        message_type_label("message_type").alias("message_type"),
        "sent_at",
        "edited_at",
        "is_deleted",
        "sender",
    )


def listing_details(
    listings: DataFrame,
    users: DataFrame,
    raw_messages: DataFrame,
    user_fields: Sequence[str] = ("username", "full_name"),
    message_fields: Sequence[str] = ("content", "sent_at"),
) -> DataFrame:
    """Return each listing with its parsed `images`, its `seller` and its source `message`."""
    source_messages = messages_by_id(
        raw_messages.select("id", *message_fields), listings
    )
    lookups = [
        ("seller_id", _nest_as_struct(users, "seller_id", "seller", user_fields)),
        (
            "message_id",
            _nest_as_struct(source_messages, "message_id", "message", message_fields),
        ),
    ]
    return chain_lookup_joins(listings, lookups, spread_by="id").select(
        "id",
        "title",
        "price",
        "status",
        parse_string_array(F.col("image_urls")).alias("images"),
        "seller",
        "message",
    )


def with_categories(
    profiles: DataFrame,
    seller_categories: DataFrame,
    categories: DataFrame,
    category_fields: Sequence[str] = ("name",),
) -> DataFrame:
    """Add each profile's linked `category_ids`, plus `categories` structs for those that exist.

    A profile links to a category at most once, so the category count bounds the array sizes.
    """
    category_lookup = _nest_as_struct(
        categories, "category_id", "category", category_fields
    )
    categories_by_profile = (
        lookup_join(
            seller_categories,
            category_lookup,
            "category_id",
            spread_by="seller_profile_id",
        )
        .groupBy(F.col("seller_profile_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list("category_id")).alias("category_ids"),
            F.sort_array(F.collect_list("category")).alias("categories"),
        )
    )
    return profiles.join(categories_by_profile, "id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("category_ids", "categories")}
    )


def detail_documents(tables: Tables) -> dict[str, DataFrame]:
    """Build all chat, message, listing and profile documents using the `DETAIL_DOCUMENTS` schemas."""

    def build_lookup(df: DataFrame, name: str) -> tuple[str, DataFrame]:
        return f"{name}_id", _nest_as_struct(df, f"{name}_id", name, df.columns[1:])

    users = tables.users
    raw_messages = tables.message_copies
    categories = tables.categories
    listings = tables.listings.withColumn(
        "image_urls", parse_string_array(F.col("image_urls"))
    )
    messages = distinct_message_rows(raw_messages)
    listing_lookups = [
        build_lookup(users, "seller"),
        build_lookup(messages_by_id(raw_messages, listings), "message"),
    ]
    documents = {
        "chats": _chunk_chat_members(
            tables.chats, tables.chat_members, build_lookup(users, "user")[1]
        ),
        # A shuffle join clusters messages by sender, so the repeated structs compress far better.
        "messages": chain_lookup_joins(
            messages,
            [build_lookup(users, "sender")],
            spread_by="id",
            profile=raw_messages,
            broadcast=False,
        ),
        "marketplace_items": chain_lookup_joins(
            listings, listing_lookups, spread_by="id"
        ),
        "seller_profiles": with_categories(
            tables.seller_profiles,
            tables.seller_categories,
            categories,
            categories.columns[1:],
        ),
    }
    return {name: DETAIL_DOCUMENTS[name].conform(df) for name, df in documents.items()}


def _chunk_chat_members(
    chats: DataFrame, members: DataFrame, users: DataFrame
) -> DataFrame:
    """Split each chat's existing members into chunks, one row per `part`, to bound the row size.

    Chunks are assigned using only the keys, so each full member struct is shuffled just once,
    into its chunk.
    """
    # The hash distinguishes user records that share an id.
    users = users.withColumn("check", F.hash("user"))
    user_key = ["user_id", "check"]
    memberships = members.select("chat_id", "user_id")
    matched_members = lookup_join(
        memberships,
        users.select(*user_key),
        "user_id",
        spread_by="chat_id",
        how="inner",
    )
    paginated = paginate(matched_members, user_key, MAX_PAGE_SIZE, ["chat_id"])
    assignments = materialize(
        paginated.selectExpr("chat_id AS id", "page AS part", "slot", *user_key)
    )
    members_by_part = (
        lookup_join(
            assignments, users, user_key, spread_by="id", how="inner", broadcast=False
        )
        .groupBy("id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct("slot", "user")))["user"].alias(
                "members"
            )
        )
    )
    chat_parts = chats.join(
        assignments.filter("slot = 1").select("id", "part"), "id", "left"
    )
    documents = chat_parts.fillna({"part": 1}).join(
        members_by_part, ["id", "part"], "left"
    )
    return documents.withColumn("members", F.coalesce("members", F.array()))


def _nest_as_struct(
    df: DataFrame, join_key: str, struct_name: str, fields: Sequence[str]
) -> DataFrame:
    return df.select(
        F.col("id").alias(join_key), F.struct("id", *fields).alias(struct_name)
    )
