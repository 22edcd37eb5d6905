"""Listing counts and values overall and by seller, category, chat and day.

Monetary amounts are summed as exact decimals, ignoring currency. Statuses require an exact match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.labels import chat_label, user_label
from chatbazaar.functions.numbers import mean_price, to_money_total, or_zero, ratio
from chatbazaar.functions.times import utc_date
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.ordering import collect_by_position, top_n, top_n_per_group

STATUS_COUNTS = ("total_items", "active_items", "sold_items", "cancelled_items")
LISTING_MEASURES = (*STATUS_COUNTS, "priced_items", "listed_value", "sold_value")
TOP_SELLERS = 10
SELLER_RANKINGS = {"sold": "sold_items", "listed": "total_items"}


def is_sold() -> Column:
    return F.col("status") == "sold"


def aggregate_listings(listings: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate the `LISTING_MEASURES` by the given keys. Supports streaming input."""
    return listings.groupBy(*group_keys).agg(
        F.count("*").alias("total_items"),
        F.count_if(F.col("status") == "active").alias("active_items"),
        F.count_if(is_sold()).alias("sold_items"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_items"),
        F.count("price").alias("priced_items"),
        F.sum("price").alias("listed_value"),
        F.sum(F.when(is_sold(), F.col("price"))).alias("sold_value"),
    )


def listing_days(listings: DataFrame) -> DataFrame:
    """Aggregate listings created, their value, and listings sold per day. Supports streaming input.

    A listing is counted on its creation date and again on its sale date.
    """
    is_creation = F.col("event") == "created_at"
    return (
        listings.unpivot("price", ["created_at", "sold_at"], "event", "at")
        .filter(F.col("at").isNotNull())
        .groupBy(utc_date("at").alias("date"))
        .agg(
            F.count_if(is_creation).alias("items_listed"),
            F.count_if(~is_creation).alias("items_sold"),
            F.sum(F.when(is_creation, F.col("price"))).alias("listed_value"),
        )
    )


def category_declarations(links: DataFrame) -> DataFrame:
    """Count seller profile declarations per category."""
    non_null_links = links.filter(F.col("category_id").isNotNull())
    return non_null_links.groupBy("category_id").agg(
        F.count("*").alias("sellers_count")
    )


def marketplace_statistics(totals: DataFrame) -> DataFrame:
    """Roll up totals at any grain into one overall row, with zeros if there are no listings."""
    grand_totals = totals.agg(
        *(or_zero(F.sum(name)).alias(name) for name in LISTING_MEASURES)
    )
    return grand_totals.select(
        *STATUS_COUNTS,
        to_money_total("sold_value").alias("total_revenue"),
        mean_price("listed_value", "priced_items").alias("average_price"),
    )


def top_sellers(
    totals: DataFrame, users: DataFrame, by: str = "sold", n: int = TOP_SELLERS
) -> DataFrame:
    """Return the top `n` sellers by 'sold' or 'listed' item count, breaking ties by lowest id."""
    sellers = totals.dropna(subset="seller_id").withColumn(
        "items_sold", F.col(SELLER_RANKINGS[by])
    )
    return _join_top_seller_names(
        top_n(sellers, [F.desc("items_sold"), "seller_id"], n), users
    )


def rank_sellers(totals: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Compute both `top_sellers` rankings in one pass, distinguished by `ranked_by`."""
    sellers = (
        totals.dropna(subset="seller_id")
        .withColumns(
            {by: F.col(count_col) for by, count_col in SELLER_RANKINGS.items()}
        )
        .unpivot(
            ["seller_id", "sold_value"],
            list(SELLER_RANKINGS),
            "ranked_by",
            "items_sold",
        )
    )
    order_by = [F.desc("items_sold"), "seller_id"]
    ranked_sellers = union_by_name(
        top_n(sellers.filter(f"ranked_by = '{by}'"), order_by, n)
        for by in SELLER_RANKINGS
    )
    return _join_top_seller_names(ranked_sellers, users, "ranked_by")


def seller_statistics(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Return counts and values per seller. Names come from `users`, defaulting to 'User <id>'."""
    return _join_names(totals, _select_seller_names(users), "seller_id").select(
        "seller_id",
        user_label("username", "seller_id").alias("username"),
        F.col("total_items").alias("total_items_listed"),
        "active_items",
        "sold_items",
        mean_price("listed_value", "priced_items").alias("avg_listing_price"),
        to_money_total("listed_value").alias("total_listed_value"),
        to_money_total("sold_value").alias("total_sold_value"),
    )


def category_statistics(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Return counts and mean price per category. The name is null for ids not in `categories`."""
    return _join_names(totals, select_category_names(categories), "category_id").select(
        "category_id",
        "category_name",
        *STATUS_COUNTS,
        mean_price("listed_value", "priced_items").alias("avg_price"),
    )


def chat_marketplace_stats(totals: DataFrame, chats: DataFrame) -> DataFrame:
    """Return listing counts per chat. The name is null only for ids not in `chats`."""
    chat_names = chats.select(
        F.col("id").alias("chat_id"), chat_label("name").alias("chat_name")
    )
    return _join_names(totals, chat_names, "chat_id").select(
        "chat_id", "chat_name", "total_items", "active_items", "sold_items"
    )


def daily_marketplace_stats(days: DataFrame) -> DataFrame:
    """Return daily listings and sales. Unlike in other reports, the mean treats null prices as 0."""
    return days.select(
        "date",
        "items_listed",
        "items_sold",
        mean_price("listed_value", "items_listed").alias("avg_listing_price"),
    )


def seller_category_stats(declarations: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the number of profiles declaring each category, with its name if in `categories`."""
    return _join_names(
        declarations, select_category_names(categories), "category_id"
    ).select("category_id", "category_name", "sellers_count")


def compute_filtered_statistics(
    listings: DataFrame,
    users: DataFrame,
    chat_id: int | None = None,
    seller_id: int | None = None,
    per_chat: bool = False,
    n: int = 10,
) -> DataFrame:
    """Compute listing counts and an array of the top `n` sellers in `users`, overall or per chat.

    The chat filter applies to both the counts and the ranking. The seller filter applies only to
    the counts, so sellers can compare their own metrics with the top sellers.
    """
    if chat_id is not None:
        listings = listings.filter(F.col("chat_id") == chat_id)
    group_keys = ["chat_id"] if per_chat else []
    totals = aggregate_listings(listings, *group_keys, "seller_id")
    seller_filter = (
        F.lit(True) if seller_id is None else F.col("seller_id") == seller_id
    )
    counts = totals.groupBy(*group_keys).agg(
        *(
            or_zero(F.sum(F.when(seller_filter, F.col(name)))).alias(name)
            for name in ("total_items", "active_items", "sold_items")
        )
    )
    sellers = totals.filter(F.col("sold_items") > 0).join(
        _select_seller_names(users), "seller_id"
    )
    order_by = [F.desc("sold_items"), "seller_id"]
    seller_struct = F.struct(
        F.col("seller_id").alias("user_id"),
        "username",
        F.col("sold_items").alias("items_sold"),
    )
    top_sellers_agg = collect_by_position(seller_struct).alias("top_sellers")
    if not per_chat:
        return counts.withColumn(
            "top_sellers", top_n(sellers, order_by, n).agg(top_sellers_agg).scalar()
        )
    chat_rankings = (
        top_n_per_group(sellers, group_keys, order_by, n)
        .groupBy(*group_keys)
        .agg(top_sellers_agg)
    )
    return counts.join(chat_rankings, group_keys, "left").withColumn(
        "top_sellers", F.coalesce("top_sellers", F.array())
    )


def build_seller_dashboard(
    listings: DataFrame, profiles: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute sell-through, negotiated discount, main category and undeclared listings per seller."""
    has_positive_prices = (F.col("price") > 0) & (F.col("current_price") > 0)
    category_totals = listings.groupBy("seller_id", "category_id").agg(
        F.count("*").alias("items"),
        F.count_if(is_sold()).alias("sold_items"),
        F.sum(F.when(has_positive_prices, F.col("price"))).alias("asked"),
        F.sum(F.when(has_positive_prices, F.col("current_price"))).alias("agreed"),
    )
    profile_owners = profiles.select(
        F.col("id").alias("seller_profile_id"), F.col("user_id").alias("seller_id")
    )
    declared_categories = (
        links.join(profile_owners, "seller_profile_id")
        .select("seller_id", "category_id", F.lit(True).alias("declared"))
        .distinct()
    )
    has_category = F.col("category_id").isNotNull()
    category_sort_key = F.when(has_category, F.struct(-F.col("items"), "category_id"))
    undeclared_count = F.when(has_category & F.col("declared").isNull(), F.col("items"))
    discount_amount = (F.sum("asked") - F.sum("agreed")).cast("double")
    seller_totals = (
        category_totals.join(declared_categories, ["seller_id", "category_id"], "left")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("listed"),
            F.sum("sold_items").alias("sold"),
            (discount_amount / F.sum("asked").cast("double")).alias("discount"),
            F.min_by("category_id", category_sort_key).alias("main_category_id"),
            or_zero(F.sum(undeclared_count)).alias("undeclared_listings"),
        )
    )
    profile_counts = profile_owners.groupBy("seller_id").count()
    return seller_totals.join(profile_counts, "seller_id", "left").select(
        "seller_id",
        F.col("count").isNotNull().alias("has_profile"),
        "listed",
        "sold",
        ratio("sold", "listed").alias("sell_through"),
        "discount",
        "main_category_id",
        "undeclared_listings",
    )


def select_category_names(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )


def _select_seller_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("seller_id"), "username")


def _join_top_seller_names(
    ranked_sellers: DataFrame, users: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join usernames, broadcasting only the top sellers and their names to avoid shuffling `users`."""
    seller_names = _select_seller_names(users).join(
        F.broadcast(ranked_sellers), "seller_id", "left_semi"
    )
    return ranked_sellers.join(F.broadcast(seller_names), "seller_id", "left").select(
        *extra_cols,
        "position",
        "seller_id",
        user_label("username", "seller_id").alias("username"),
        "items_sold",
        to_money_total("sold_value").alias("total_revenue"),
    )


def _join_names(summary: DataFrame, name_lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join names after aggregation, when both sides have one row per key."""
    return summary.filter(F.col(join_key).isNotNull()).join(
        name_lookup, join_key, "left"
    )
