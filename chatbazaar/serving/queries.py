"""Entry points for list, search and detail queries over the tables in `data_dir`.

'Newest first' sorts null timestamps first and breaks ties by ascending id, so pages never overlap.
Page numbers start at 1 and page sizes range from 1 to 250. Single-page queries return each row's
overall `position`, `has_next`, `next_page` and `prev_page`, plus `total` and `total_pages` when
`include_total` is set. Detail views cover the whole table unless filtered by `ids`.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import parse_string_array
from chatbazaar.operators.keyed import filter_by_ids
from chatbazaar.operators.paging import (
    DEFAULT_PAGE_SIZE,
    newest_first,
    get_page,
    get_page_after,
    paginate,
)
from chatbazaar.operators.sampling import uniform_sample
from chatbazaar.schemas import OPERATIONAL_TABLES
from chatbazaar.scratch import materialize
from chatbazaar.serving import candidates, details, lists, lookups, search
from chatbazaar.sources.tables import open_tables


def active_users_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 2,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of active users, newest first, with pagination metadata."""
    users = open_tables(spark, data_dir).active_users
    user_summaries = users.select("id", "username", "email", "full_name", "created_at")
    return get_page(user_summaries, newest_first(), page, page_size, include_total)


def chats_page(
    spark: SparkSession,
    data_dir: str,
    chat_type: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of chats, newest first, optionally filtered by type."""
    chats = open_tables(spark, data_dir).chats
    if chat_type:
        chats = chats.filter(F.col("chat_type") == chat_type)
    return get_page(chats, newest_first(), page, page_size, include_total)


def messages_page(
    spark: SparkSession,
    data_dir: str,
    chat_id: int | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of visible messages, newest first, optionally filtered by chat.

    Raises `LookupError` if the given chat does not exist.
    """
    tables = open_tables(spark, data_dir)
    raw_messages = tables.visible_copies
    if chat_id is not None:
        if filter_by_ids(tables.chats, [chat_id]).isEmpty():
            raise LookupError(f"there is no chat {chat_id}")
        raw_messages = raw_messages.filter(F.col("chat_id") == chat_id)
    return lists.messages_page(raw_messages, page, page_size, include_total)


def messages_after(
    spark: SparkSession,
    data_dir: str,
    message_id: int,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page of chat history that follows `message_id`, using keyset pagination.

    Unlike offset pagination, this costs the same at any depth and is stable as new messages arrive.
    """
    tables = open_tables(spark, data_dir)
    cursor = (
        filter_by_ids(tables.message_copies, [message_id])
        .select("chat_id", "sent_at")
        .first()
    )
    if cursor is None:
        raise LookupError(f"there is no message {message_id}")
    history = tables.visible_copies.filter(
        F.col("chat_id") == cursor.chat_id
    ).distinct()
    return get_page_after(
        history, cursor.sent_at, message_id, page_size, time="sent_at"
    )


def listings_page(
    spark: SparkSession,
    data_dir: str,
    chat_id: int | None = None,
    seller_id: int | None = None,
    status: str | None = None,
    category_id: int | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    term: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of listings that match the given filters, newest first."""
    listings = open_tables(spark, data_dir).listings
    matches = search.search_listings(
        listings, chat_id, seller_id, status, category_id, min_price, max_price, term
    )
    page_listings = get_page(matches, newest_first(), page, page_size, include_total)
    return page_listings.withColumn(
        "image_urls", parse_string_array(F.col("image_urls"))
    )


def categories_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of categories ordered by name."""
    categories = open_tables(spark, data_dir).categories
    return get_page(categories, lists.CATEGORY_ORDER, page, page_size, include_total)


def sellers_page(
    spark: SparkSession,
    data_dir: str,
    category_id: int | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of seller profiles, newest first, optionally filtered by category.

    Each profile includes its linked `category_ids` and full `categories` for those that exist.
    """
    tables = open_tables(spark, data_dir)
    profiles = tables.seller_profiles
    categories = tables.categories
    if category_id is not None:
        profiles = lists.sellers_in_category(
            profiles, tables.seller_categories, category_id
        )
    page_profiles = materialize(
        get_page(profiles, newest_first(), page, page_size, include_total)
    )
    category_links = tables.seller_categories.join(
        page_profiles, F.expr("seller_profile_id = id"), "left_semi"
    )
    enriched = details.with_categories(
        page_profiles, category_links, categories, categories.columns[1:]
    )
    base_cols = ["position", *profiles.columns]
    return enriched.select(
        *base_cols,
        "category_ids",
        "categories",
        *page_profiles.drop(*base_cols).columns,
    )


def chats_paged_by_type(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Assign each chat a page and slot within its chat type.

    Types are matched exactly and paginated separately, newest first. `slot` is the position within
    the page, and `total` and `total_pages` are computed per type.
    """
    return lists.chats_paged_by_type(open_tables(spark, data_dir).chats, page_size)


def chat_message_pages(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each chat's visible messages, newest first.

    Returns one row per chat and page with the ordered message ids, suitable for populating a cache.
    A chat without messages gets an empty first page, and messages of missing chats are excluded.
    """
    tables = open_tables(spark, data_dir)
    return lists.chat_message_pages(tables.chats, tables.visible_messages, page_size)


def chat_member_pages(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each chat's member ids, for groups too large to nest in a single row."""
    tables = open_tables(spark, data_dir)
    return lists.chat_member_pages(tables.chats, tables.chat_members, page_size)


def category_seller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories ranked by name, each with its first page of linked sellers.

    `first_page` contains the ids of up to 50 existing profiles, newest first. Each row also has the
    total seller and page counts. Names are ordered by code point.
    """
    tables = open_tables(spark, data_dir)
    return lists.category_seller_directory(
        tables.categories, tables.seller_categories, tables.seller_profiles
    )


def search_listings(
    spark: SparkSession,
    data_dir: str,
    chat_id: int | None = None,
    seller_id: int | None = None,
    status: str | None = "active",
    category_id: int | None = None,
    min_price: Decimal | None = Decimal("20.00"),
    max_price: Decimal | None = Decimal("600.00"),
    term: str | None = "retro",
) -> DataFrame:
    """Search listings and paginate all matches. Defaults to active, mid-priced retro items.

    A listing must match every given filter, and price bounds are inclusive. `term` is matched
    case-insensitively anywhere in the title or description; see `chatbazaar.functions.terms` for
    wildcards. Each match gets a newest-first `position` and a `page`, with 50 rows per page.
    """
    listings = open_tables(spark, data_dir).listings
    output_cols = [
        "seller_id",
        "chat_id",
        "category_id",
        "title",
        "price",
        "created_at",
    ]
    matches = search.search_listings(
        listings, chat_id, seller_id, status, category_id, min_price, max_price, term
    )
    return paginate(matches.select("id", *output_cols), newest_first()).select(
        "id", "position", "page", *output_cols
    )


def answer_listing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first page for each search in the request log.

    Filters work as in `search_listings`. `first_page` contains the ids of the 50 newest matches.
    Searches are batched to avoid scanning the listings once per search.
    """
    tables = open_tables(spark, data_dir)
    return search.execute_searches(tables.api_requests, tables.listings)


def answer_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every lookup by id in the request log, across all six entity types.

    Each result has the requested id, a `found` flag, and the row's name, title or content as
    `label`. Lookups also match inactive users and soft-deleted messages.
    """
    tables = open_tables(spark, data_dir)
    return lookups.resolve_key_lookups(tables.api_requests, tables)


def rows_by_id(
    spark: SparkSession, data_dir: str, table: str, ids: Sequence[int]
) -> DataFrame:
    """Return the distinct rows with the given ids from an operational table."""
    return filter_by_ids(
        open_tables(spark, data_dir).read(OPERATIONAL_TABLES[table]), ids
    ).distinct()


def chat_with_members(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = ()
) -> DataFrame:
    """Return each chat with a nested array of its members.

    Members are existing users, including inactive ones, sorted by id. They are collected into a
    single row per chat, so use `chat_member_pages` for groups with many millions of members.
    """
    tables = open_tables(spark, data_dir)
    return details.chat_with_members(
        _filter_by_optional_ids(tables.chats, ids), tables.chat_members, tables.users
    )


def message_with_sender(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = ()
) -> DataFrame:
    """Return each message, including soft-deleted ones, with its sender nested.

    The sender is null if the user is missing, and a missing message type defaults to text.
    """
    tables = open_tables(spark, data_dir)
    return details.message_with_sender(
        _filter_by_optional_ids(tables.message_copies, ids), tables.users
    )


def listing_details(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = ()
) -> DataFrame:
    """Return each listing with parsed image URLs and its seller and source message nested.

    `images` is null unless the stored value is a JSON array containing only strings. If the seller
    or message is missing, that struct is null and the rest of the listing is unaffected.
    """
    tables = open_tables(spark, data_dir)
    listings = _filter_by_optional_ids(tables.listings, ids)
    return details.listing_details(listings, tables.users, tables.message_copies)


def seller_with_categories(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = ()
) -> DataFrame:
    """Return each seller profile with a nested array of its linked categories.

    Categories are sorted by id. Links to missing categories are dropped, so the array may be empty.
    """
    tables = open_tables(spark, data_dir)
    profiles = details.with_categories(
        _filter_by_optional_ids(tables.seller_profiles, ids),
        tables.seller_categories,
        tables.categories,
    )
    return profiles.select(
        F.col("id").alias("profile_id"),
        "user_id",
        "display_name",
        "location",
        "categories",
    )


def listing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group chat messages that could still become listings, with a draft description.

    A candidate must be visible, explicitly of type 'text' and not yet referenced by any listing.
    The draft is its first 500 characters, or null if it has 20 characters or fewer.
    """
    tables = open_tables(spark, data_dir)
    return candidates.listing_candidates(
        tables.message_copies, tables.chats, tables.listings
    )


def sample_listing_candidates(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of the messages eligible for listing.

    Visible text messages in group chats are eligible, even if already listed. The sample has
    exactly `size` rows if enough are available, and depends only on the message ids and `seed`.
    """
    tables = open_tables(spark, data_dir)
    eligible = candidates.listing_candidates(tables.message_copies, tables.chats)
    max_row_count = tables.message_copies.count()
    return uniform_sample(
        eligible.drop("draft_description"), "message_id", size, seed, max_row_count
    )


def _filter_by_optional_ids(df: DataFrame, ids: Sequence[int]) -> DataFrame:
    return filter_by_ids(df, ids) if ids else df
