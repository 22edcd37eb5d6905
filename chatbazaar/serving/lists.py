"""Paginated results for the service's list endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import ceil_div, or_zero
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.keyed import filter_by_ids
from chatbazaar.operators.ordering import (
    Order,
    collect_by_position,
    with_row_numbers,
    top_n,
    top_n_per_group,
)
from chatbazaar.operators.paging import (
    DEFAULT_PAGE_SIZE,
    newest_first,
    get_page,
    build_pages,
    paginate,
    with_page_fields,
)

CATEGORY_ORDER = ("name", "id")
NUM_NEWEST_CHATS = 500


def chats_paged_by_type(
    chats: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Assign each chat a page and slot within its chat type, newest first."""
    chat_keys = chats.select("id", "chat_type", "created_at")
    paginated = paginate(chat_keys, newest_first(), page_size, keys=["chat_type"])
    return with_page_fields(paginated, page_size).select(
        F.col("id").alias("chat_id"),
        "chat_type",
        "page",
        "slot",
        "total",
        "total_pages",
    )


def messages_page(
    raw_messages: DataFrame, page: int, page_size: int, include_total: bool = True
) -> DataFrame:
    """Return one page of messages, newest first. Content is shuffled only for that page."""
    sort_keys = raw_messages.select("id", "sent_at").distinct()
    page_keys = get_page(
        sort_keys, newest_first("sent_at"), page, page_size, include_total
    )
    page_fields = [
        name
        for name in page_keys.columns
        if name not in ("position", *sort_keys.columns)
    ]
    page_messages = raw_messages.join(F.broadcast(page_keys.drop("sent_at")), "id")
    return page_messages.select(
        "position", *raw_messages.columns, *page_fields
    ).distinct()


def chat_message_pages(
    chats: DataFrame, messages: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each chat's history, newest first. A chat without messages gets one empty page."""
    entries = messages.select("chat_id", "id", "sent_at")
    return _paginate_per_chat(
        chats, entries, newest_first("sent_at"), "message_ids", page_size
    )


def chat_member_pages(
    chats: DataFrame, members: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each chat's member ids in ascending order, bounding row size for large groups."""
    entries = members.select("chat_id", F.col("user_id").alias("id"))
    return _paginate_per_chat(chats, entries, ["id"], "member_ids", page_size)


def sellers_in_category(
    profiles: DataFrame, seller_categories: DataFrame, category_id: int
) -> DataFrame:
    """Return the seller profiles linked to a category."""
    category_links = seller_categories.filter(F.col("category_id") == category_id)
    return filter_by_ids(profiles, category_links.select("seller_profile_id"))


def category_seller_directory(
    categories: DataFrame,
    seller_categories: DataFrame,
    profiles: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the categories ranked by name, each with its first page of seller profile ids."""
    sellers = seller_categories.select(
        "category_id", F.col("seller_profile_id").alias("id")
    ).join(profiles.select("id", "created_at"), "id")
    seller_counts = sellers.groupBy("category_id").count()
    first_pages = (
        top_n_per_group(sellers, ["category_id"], newest_first(), page_size)
        .groupBy("category_id")
        .agg(collect_by_position("id").alias("first_page"))
    )
    return (
        with_row_numbers(categories.select("id", "name"), CATEGORY_ORDER)
        .withColumnRenamed("id", "category_id")
        .join(seller_counts, "category_id", "left")
        .join(first_pages, "category_id", "left")
        .select(
            "category_id",
            F.col("position").cast("int"),
            "name",
            or_zero("count").alias("total_sellers"),
            ceil_div(or_zero("count"), page_size).alias("total_pages"),
            F.coalesce("first_page", F.array()).alias("first_page"),
        )
    )


def messages_of_newest_chats(
    chats: DataFrame, messages: DataFrame, n: int = NUM_NEWEST_CHATS
) -> DataFrame:
    """Return the `n` newest chats' messages with `chat_position`. Only `n` ids are broadcast."""
    newest_chats = top_n(chats.select("id", "created_at"), newest_first(), n).select(
        F.col("id").alias("chat_id"), F.col("position").alias("chat_position")
    )
    return messages.join(F.broadcast(newest_chats), "chat_id")


def _paginate_per_chat(
    chats: DataFrame, entries: DataFrame, order: Order, ids_col: str, page_size: int
) -> DataFrame:
    """Paginate `entries` (chat_id, id, ...) per existing chat, with each page's ids in `ids_col`."""
    chat_ids = chats.select(F.col("id").alias("chat_id"))
    pages = build_pages(entries, "id", order, page_size, ["chat_id"]).withColumnRenamed(
        "entries", ids_col
    )
    # Each chat has exactly one first page, so only the later pages need a skew-aware join.
    first_pages = chat_ids.join(
        pages.filter(F.col("page") == 1), "chat_id", "left"
    ).select(
        "chat_id",
        F.lit(1).cast("bigint").alias("page"),
        or_zero("total").alias("total"),
        F.coalesce(ids_col, F.array()).alias(ids_col),
    )
    later_pages = pages.filter(F.col("page") > 1)
    later_pages = lookup_join(
        later_pages, chat_ids, "chat_id", spread_by="page", how="left_semi"
    )
    return with_page_fields(first_pages.unionByName(later_pages), page_size).select(
        "chat_id", "page", ids_col, "has_next", "total", "total_pages"
    )
