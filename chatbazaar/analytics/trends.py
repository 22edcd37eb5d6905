"""Growth, retention and conversion over time.

Unpartitioned windows here run over one row per calendar day, so their size is bounded by the date
range rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.analytics.marketplace import (
    select_category_names,
    is_sold,
    listing_days,
)
from chatbazaar.functions.numbers import or_zero, ratio
from chatbazaar.functions.times import utc_date, utc_month, whole_seconds_between
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.ordering import quantiles, running_sum
from chatbazaar.sources.tables import chats_of_type

ACTIVITY_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def build_daily_platform_overview(
    users: DataFrame, chats: DataFrame, message_counts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count daily sign-ups, new chats, messages, listings and sales, including inactive days."""
    created_date = utc_date("created_at").alias("date")
    counts = union_by_name(
        [
            users.select(created_date, F.lit(1).alias("new_users")),
            chats.select(created_date, F.lit(1).alias("new_chats")),
            message_counts.select("date", F.col("messages").alias("total_messages")),
            listing_days(listings).select("date", "items_listed", "items_sold"),
        ]
    ).filter(F.col("date").isNotNull())
    daily_counts = counts.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    date_window = Window.orderBy("date")
    return _fill_missing_dates(daily_counts).withColumns(
        {
            "users_to_date": F.sum("new_users").over(date_window),
            "messages_7d": F.sum("total_messages").over(date_window.rowsBetween(-6, 0)),
        }
    )


def compute_rolling_active_users(messages: DataFrame) -> DataFrame:
    """Compute exact distinct sender counts over trailing 1-, 7- and 30-day windows.

    Each active day opens an interval that ends after the window length or on the sender's next
    active day, whichever comes first. A sender's intervals never overlap, so a running sum of +1
    per start and -1 per end gives the distinct count without exploding each row into 30 windows.
    Duplicate input rows do not affect the result.
    """
    next_active_date = F.lead("date").over(
        Window.partitionBy("sender_id").orderBy("date")
    )
    interval_counts = (
        messages.filter(F.col("sent_at").isNotNull())
        .select("sender_id", utc_date("sent_at").alias("date"))
        .distinct()
        .select("date", F.datediff(next_active_date, "date").alias("gap"))
        .groupBy(
            "date",
            F.least("gap", F.lit(max(ACTIVITY_WINDOW_DAYS.values()))).alias("gap"),
        )
        .count()
    )

    def build_delta(metric: str, date: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("span"), date.alias("date"), delta.alias("senders")
        )

    deltas = []
    for metric, window_days in ACTIVITY_WINDOW_DAYS.items():
        end_date = F.date_add("date", F.least("gap", F.lit(window_days)))
        deltas += [
            build_delta(metric, F.col("date"), F.col("count")),
            build_delta(metric, end_date, -F.col("count")),
        ]
    daily_deltas = (
        interval_counts.select(F.inline(F.array(*deltas)))
        .groupBy("date")
        .agg(
            *(
                F.sum(F.when(F.col("span") == m, F.col("senders"))).alias(m)
                for m in ACTIVITY_WINDOW_DAYS
            )
        )
    )
    active_counts = _fill_missing_dates(daily_deltas).select(
        "date",
        *(
            F.sum(metric).over(Window.orderBy("date")).alias(metric)
            for metric in ACTIVITY_WINDOW_DAYS
        ),
    )
    max_remaining_active = F.max("active_1d").over(Window.orderBy(F.desc("date")))
    return (
        active_counts.withColumn("_to_come", max_remaining_active)
        .filter(F.col("_to_come") > 0)
        .select(
            *active_counts.columns, ratio("active_1d", "active_30d").alias("stickiness")
        )
    )


def compute_signup_cohort_retention(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that sent a message in each month.

    Duplicate message rows do not affect the result.
    """
    cohorts = users.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("sender_id"), utc_month("created_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month_offset = F.timestamp_diff(
        "MONTH",
        F.col("cohort_month").cast("timestamp_ntz"),
        F.col("month").cast("timestamp_ntz"),
    )
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .select("sender_id", utc_month("sent_at").alias("month"))
        .distinct()
        .join(cohorts, "sender_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("senders"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            month_offset.cast("int").alias("month_offset"),
            "cohort_size",
            "senders",
            ratio("senders", "cohort_size").alias("retention"),
        )
    )


def build_listing_funnel(
    text_messages: DataFrame, chats: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build the monthly conversion funnel from group-chat text messages to listings to sales."""
    sales_by_message = listings.groupBy(F.col("message_id").alias("id")).agg(
        F.count_if(is_sold()).alias("sales")
    )
    return (
        text_messages.filter(F.col("sent_at").isNotNull())
        .join(sales_by_message, "id", "left")
        .groupBy("chat_id", utc_month("sent_at").alias("month"))
        .agg(
            F.count("*").alias("candidates"),
            F.count("sales").alias("listed"),
            F.count_if(F.col("sales") > 0).alias("sold"),
        )
        .join(chats_of_type(chats, "group"), "chat_id")
        .groupBy("month")
        .agg(*(F.sum(stage).alias(stage) for stage in ("candidates", "listed", "sold")))
        .withColumns(
            {
                "list_rate": ratio("listed", "candidates"),
                "sale_rate": ratio("sold", "listed"),
            }
        )
    )


def compute_category_sale_speed(
    listings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the exact median, 90th percentile and mean seconds to sale per category."""
    duration_counts = (
        listings.filter(is_sold() & F.col("category_id").isNotNull())
        .filter(F.col("sold_at") >= F.col("created_at"))
        .groupBy(
            "category_id", whole_seconds_between("created_at", "sold_at").alias("wait")
        )
        .count()
    )
    total_seconds = F.sum(F.col("wait").cast("decimal(20,0)") * F.col("count")).cast(
        "double"
    )
    duration_stats = (
        running_sum(
            duration_counts, ["category_id"], ["wait"], F.col("count"), "reached"
        )
        .groupBy("category_id")
        .agg(
            F.sum("count").alias("sold_items"),
            *quantiles(
                "wait", "reached", {"median_seconds": (1, 2), "p90_seconds": (9, 10)}
            ),
            (total_seconds / F.sum("count")).alias("mean_seconds"),
        )
    )
    return duration_stats.join(
        select_category_names(categories), "category_id", "left"
    ).select("category_id", "category_name", *duration_stats.columns[1:])


def _fill_missing_dates(daily_counts: DataFrame) -> DataFrame:
    """Return a row for every date from the first to the last, filling missing counts with zero."""
    day_before_next = F.date_sub(F.lead("date").over(Window.orderBy("date")), 1)
    return (
        daily_counts.withColumn("_until", F.coalesce(day_before_next, "date"))
        .withColumn(
            "_day", F.explode(F.sequence(F.unix_date("date"), F.unix_date("_until")))
        )
        .select(
            F.date_from_unix_date("_day").alias("date"),
            *(
                or_zero(
                    F.when(F.col("_day") == F.unix_date("date"), F.col(name))
                ).alias(name)
                for name in daily_counts.columns[1:]
            ),
        )
    )
