"""Analytics reports computed from the operational tables at `data_dir`.

Unless stated otherwise, reports count deduplicated visible messages and listings of any status.
Days and hours are in UTC, and rows with a null timestamp are excluded from time-based groups.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.analytics import (
    conversations,
    estimates,
    marketplace,
    messaging,
    trends,
)
from chatbazaar.analytics.catalog import (
    build_analytic_tables,
    load_operational_resources,
)
from chatbazaar.analytics.marketplace import aggregate_listings
from chatbazaar.analytics.tallies import count_distinct_messages
from chatbazaar.schemas import OPERATIONAL_TABLES
from chatbazaar.sources.tables import open_tables, visible_text_messages
from chatbazaar.stores import Upsert, open_store


def user_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible message count, chat count and last message time per active user.

    Active users with no messages get zero counts and a null timestamp. Messages from inactive or
    unknown senders are excluded here, but are included in the chat and time-based reports.
    """
    tables = open_tables(spark, data_dir)
    pairs = messaging.sender_chat_pairs(
        count_distinct_messages(tables.visible_copies, "sender_id", "chat_id")
    )
    return messaging.user_statistics(pairs, tables.active_users)


def chat_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible message count, sender count and first and last message times per chat.

    Every chat has a row regardless of its senders, and unnamed chats are labelled 'Chat Privado'.
    Messages that reference a missing chat are excluded.
    """
    tables = open_tables(spark, data_dir)
    pairs = messaging.sender_chat_pairs(
        count_distinct_messages(tables.visible_copies, "sender_id", "chat_id")
    )
    return messaging.chat_statistics(pairs, tables.chats)


def daily_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, senders and chats per UTC day, split into private and group traffic.

    Senders and chats are exact distinct counts, and days with no messages are omitted. Traffic is
    private if the chat is of type 'private' or is missing. Any other type counts as a group.
    """
    tables = open_tables(spark, data_dir)
    message_counts = count_distinct_messages(
        tables.visible_copies, "date", "sender_id", "chat_id"
    )
    return messaging.daily_message_stats(
        messaging.presence(message_counts, "date"), tables.chats
    )


def hourly_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC hour of day.

    Counts are summed across days to show the intraday pattern. Hours with no messages are omitted.
    """
    raw_messages = open_tables(spark, data_dir).visible_copies
    return messaging.hourly_message_stats(count_distinct_messages(raw_messages, "hour"))


def weekday_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, senders and chats per day of the week.

    Monday is 0. Senders and chats are distinct counts across all weeks. Weekdays with no messages
    are zero-filled, so charts always get seven rows.
    """
    raw_messages = open_tables(spark, data_dir).visible_copies
    message_counts = count_distinct_messages(
        raw_messages, "weekday", "sender_id", "chat_id"
    )
    return messaging.weekday_message_stats(
        messaging.presence(message_counts, "weekday")
    )


def message_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per type, treating a missing type as text.

    Types are not normalised, so variants such as 'Text' appear as separate rows.
    """
    raw_messages = open_tables(spark, data_dir).visible_copies
    return messaging.message_type_summary(
        count_distinct_messages(raw_messages, "message_type")
    )


def top_message_senders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top senders by message count, including deleted messages and inactive users.

    Only senders found in `users` are ranked. Ties are broken by lowest id.
    """
    tables = open_tables(spark, data_dir)
    message_counts = count_distinct_messages(tables.message_copies, "sender_id")
    return messaging.top_message_senders(message_counts, tables.users, n)


def marketplace_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall listing counts, revenue and average price.

    Always returns one row. Revenue is the total asking price of sold listings, while the average
    covers all listings, including free ones. Statuses other than active, sold and cancelled count
    only towards the total.
    """
    return marketplace.marketplace_statistics(
        aggregate_listings(open_tables(spark, data_dir).listings)
    )


def top_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top sellers, ranked separately by sold listings and by total listings.

    `ranked_by` is 'sold' or 'listed', and `items_sold` holds the count used for that ranking. In
    both rankings, revenue covers sold listings only. Ties are broken by lowest id, and sellers who
    are not active users are labelled 'User <id>'.
    """
    tables = open_tables(spark, data_dir)
    totals = aggregate_listings(tables.listings, "seller_id")
    return marketplace.rank_sellers(totals, tables.active_users, n)


def category_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts by status and average price per category.

    Every category referenced by a listing has a row, with a null name if it no longer exists.
    Uncategorised listings are excluded; `predict_listing_category` can infer their categories.
    """
    tables = open_tables(spark, data_dir)
    totals = aggregate_listings(tables.listings, "category_id")
    return marketplace.category_statistics(totals, tables.categories)


def seller_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and values per seller.

    Every seller with a listing has a row containing total, active and sold counts, mean and total
    asking price, and total sold value. Sellers who are not active users are labelled 'User <id>'.
    """
    tables = open_tables(spark, data_dir)
    totals = aggregate_listings(tables.listings, "seller_id")
    return marketplace.seller_statistics(totals, tables.active_users)


def chat_marketplace_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts per chat.

    Shows marketplace activity by chat. Every chat id referenced by a listing has a row. The name
    is 'Chat Privado' for unnamed chats and null for missing chats.
    """
    tables = open_tables(spark, data_dir)
    totals = aggregate_listings(tables.listings, "chat_id")
    return marketplace.chat_marketplace_stats(totals, tables.chats)


def daily_marketplace_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings created and sold per UTC day, with the daily average asking price.

    Sales are dated by `sold_at`, regardless of status. The average covers listings created that
    day, and is 0 for days with sales but no new listings.
    """
    listings = open_tables(spark, data_dir).listings
    return marketplace.daily_marketplace_stats(marketplace.listing_days(listings))


def seller_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seller profiles that declare each category.

    Counts profiles, not users. Links that reference a missing profile are ignored, and categories
    with no declarations are omitted.
    """
    tables = open_tables(spark, data_dir)
    declarations = marketplace.category_declarations(tables.declared_categories)
    return marketplace.seller_category_stats(declarations, tables.categories)


def marketplace_overview(
    spark: SparkSession,
    data_dir: str,
    chat_id: int | None = None,
    seller_id: int | None = None,
) -> DataFrame:
    """Return listing counts and the top ten sellers, optionally filtered by chat or seller.

    Returns one row. The nested ranking contains known users with at least one sale. The chat
    filter applies to both the counts and the ranking. The seller filter applies only to the counts,
    so sellers can compare their own metrics with the top sellers.
    """
    tables = open_tables(spark, data_dir)
    return marketplace.compute_filtered_statistics(
        tables.listings, tables.users, chat_id, seller_id
    )


def chat_top_sellers(
    spark: SparkSession,
    data_dir: str,
    chat_id: int | None = None,
    seller_id: int | None = None,
) -> DataFrame:
    """Return listing counts and the top ten sellers per chat.

    Equivalent to `marketplace_overview` for every chat with listings, and takes the same filters.
    The ranking is empty for chats with no sales by a known user.
    """
    tables = open_tables(spark, data_dir)
    return marketplace.compute_filtered_statistics(
        tables.listings, tables.users, chat_id, seller_id, per_chat=True
    )


def seller_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sell-through, negotiated discount, main category and undeclared listings per seller.

    `sell_through` is the share of listings sold. `discount` compares total negotiated and asking
    prices over listings where both are positive, and is null if there are none. The main category
    is the most frequent one, with ties broken by lowest id. A listing is undeclared if none of the
    seller's profiles declares its category.
    """
    tables = open_tables(spark, data_dir)
    return marketplace.build_seller_dashboard(
        tables.listings, tables.seller_profiles, tables.seller_categories
    )


def daily_platform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series of sign-ups, new chats, messages, listings and sales.

    Every date from the first event to the last has a row, so trend lines need no further filling.
    Also includes the cumulative user count (active or not) and a rolling seven-day message count.
    """
    tables = open_tables(spark, data_dir)
    message_counts = count_distinct_messages(tables.visible_copies, "date")
    return trends.build_daily_platform_overview(
        tables.users, tables.chats, message_counts, tables.listings
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active sender counts (DAU, WAU, MAU) per day.

    Uses trailing 1, 7 and 30-day windows for each date between the first and the last message.
    `stickiness` is the DAU/MAU ratio.
    """
    return trends.compute_rolling_active_users(
        open_tables(spark, data_dir).visible_copies
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that sends messages in later months.

    `month_offset` is 0 for the sign-up month, and offsets with no senders are omitted. Cohorts
    include inactive users and users with no messages. Messages sent before the sign-up month are
    ignored.
    """
    tables = open_tables(spark, data_dir)
    return trends.compute_signup_cohort_retention(tables.users, tables.visible_copies)


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly conversion funnel from group text messages to listings to sales.

    Each stage counts messages by the month they were sent: those eligible for listing, those
    listed, and those with a sold listing. Each rate is relative to the previous stage.
    """
    tables = open_tables(spark, data_dir)
    text_messages = visible_text_messages(tables.message_copies)
    return trends.build_listing_funnel(text_messages, tables.chats, tables.listings)


def category_sale_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time to sale per category, with exact percentiles.

    Durations are whole seconds from creation to sale, for sold listings with both timestamps
    present and in that order. The median and 90th percentile are observed values, not
    interpolations.
    """
    tables = open_tables(spark, data_dir)
    return trends.compute_category_sale_speed(tables.listings, tables.categories)


def chat_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = 30
) -> DataFrame:
    """Split each chat into sessions at periods of inactivity longer than `gap_minutes`.

    Sessions are numbered from 1 within each chat. Each row has the start and end times, message
    and sender counts, and the first sender.
    """
    raw_messages = open_tables(spark, data_dir).visible_copies
    return conversations.sessionize_chats(raw_messages, timedelta(minutes=gap_minutes))


def chat_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reply time statistics per chat.

    A message is a reply if the previous message in the chat has a different sender, regardless of
    the delay. Each chat with replies has a row with the reply count, the mean and lower median
    delay in whole seconds, and the number of replies within a minute.
    """
    return conversations.compute_chat_reply_times(
        open_tables(spark, data_dir).visible_messages
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct senders and chats per day, month and overall from stored daily sketches.

    Exact daily distinct counts are not additive, but sketches are mergeable, so longer periods
    need no second pass over the messages. The error is about one percent. New sketches are merged
    with the stored ones and upserted, so the input can be the full history or only new and
    late-arriving messages.
    """
    sketches = estimates.build_daily_activity_sketches(
        open_tables(spark, data_dir).visible_copies
    )
    target_store = open_store(spark, store)
    table_name = "daily_activity_sketches"
    if table_name in target_store.tables():
        sketches = estimates.merge_existing_sketches(
            sketches, target_store.read(table_name)
        )
    target_store.publish([Upsert(table_name, sketches, ["date"])])
    return estimates.estimate_active_counts(target_store.read(table_name))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category and currency.

    Returns the quartiles and 95th percentile of positive prices, for use in price filters. Each is
    an observed price with a rank error of at most 0.05 percent. A null currency defaults to USD.
    """
    return estimates.estimate_price_quantiles(open_tables(spark, data_dir).listings)
