"""Refresh the small insight tables that dashboards query instead of the analytic tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatbazaar.analytics.catalog import (
    build_analytic_tables,
    load_operational_resources,
)
from chatbazaar.functions.times import hour_label
from chatbazaar.operators.frames import union_with_tag
from chatbazaar.operators.ordering import with_row_numbers, top_n
from chatbazaar.plans.load import Load
from chatbazaar.schemas import ANALYTIC_TABLES
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Replace, Store, open_store

STORE_SETTING = "spark.chatbazaar.insights.store"
TOP_N = 20
# Insight tables that are direct copies, mapped to their source analytic tables.
COPIED_TABLES = {
    "spark_message_type_mix": "message_type_summary",
    "spark_hourly_distribution": "hourly_message_stats",
    "spark_daily_activity": "daily_message_stats",
}
SOURCE_TABLES = ("user_statistics", "chat_statistics", *COPIED_TABLES.values())


def overwrite_insights(store: Store) -> None:
    """Rebuild the five insight tables from the stored analytic tables and publish them together."""
    users = top_n(
        store.read("user_statistics"), [F.desc("total_messages_sent"), "user_id"], TOP_N
    )
    chats = top_n(
        store.read("chat_statistics"), [F.desc("total_messages"), "chat_id"], TOP_N
    )
    insights = {
        "spark_top_users": users.select("position", "username", "total_messages_sent"),
        "spark_busy_chats": chats.select(
            "position", "chat_name", "total_messages", "unique_senders"
        ),
        **{name: store.read(source) for name, source in COPIED_TABLES.items()},
    }
    store.publish([Replace(*insight) for insight in insights.items()])


def union_insights(store: Store) -> DataFrame:
    """Union the stored insight tables under a common schema."""

    def rank_by_label(table: str, label: Column, *measures: str) -> DataFrame:
        """Number rows by label. Hourly and daily tables are small enough for a global window."""
        position = F.row_number().over(Window.orderBy(label)).alias("position")
        return store.read(table).select(position, label.alias("label"), *measures)

    message_types = with_row_numbers(
        store.read("spark_message_type_mix"), ["message_type"]
    )
    insights = {
        "spark_top_users": store.read("spark_top_users"),
        "spark_busy_chats": store.read("spark_busy_chats"),
        "spark_message_type_mix": message_types.select(
            F.col("position").cast("int"), "message_type", "total_count"
        ),
        "spark_hourly_distribution": rank_by_label(
            "spark_hourly_distribution", hour_label(F.col("hour")), "total_messages"
        ),
        "spark_daily_activity": rank_by_label(
            "spark_daily_activity",
            F.col("date").cast("string"),
            "total_messages",
            "unique_users",
        ),
    }
    common_cols = ("position", "label", "total_messages", "unique_senders")
    renamed = {
        name: df.toDF(*common_cols[: len(df.columns)]) for name, df in insights.items()
    }
    return union_with_tag("table_name", renamed)


def refresh_stored_insights(spark: SparkSession, store: str | None = None) -> DataFrame:
    """Refresh the insight tables in a store populated by an ETL run, and return their union.

    `store` is a directory or a JDBC URL and defaults to `spark.chatbazaar.insights.store`.
    """
    target = open_store(spark, store or spark.conf.get(STORE_SETTING))
    overwrite_insights(target)
    return union_insights(target)


def insights_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the five source analytic tables, refresh the insight tables and return their union.

    The insights are the top 20 users and top 20 chats by message count, plus copies of the message
    type, hourly and daily tables. They are built from the tables in `store` (by default,
    `spark.chatbazaar.insights.store`) and overwrite the previous insights.
    """
    resources = load_operational_resources(open_tables(spark, data_dir))
    target = open_store(spark, store or spark.conf.get(STORE_SETTING, None))
    Load(target).run(
        lambda load: [
            load.replace(ANALYTIC_TABLES[name], df)
            for name, df in build_analytic_tables(resources, SOURCE_TABLES).items()
        ]
    )
    overwrite_insights(target)
    return union_insights(target)
