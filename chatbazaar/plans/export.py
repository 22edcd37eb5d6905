"""Jobs that export the operational tables in the API's JSON formats.

Each job writes to a directory that must not already exist and returns data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import LOSSLESS_JSON_OPTIONS, parse_string_array
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.paging import MAX_PAGE_SIZE, newest_first
from chatbazaar.schemas import CHAT_MESSAGES, MAIN_RESOURCES
from chatbazaar.scratch import materialize, scratch_path, scratch_scope
from chatbazaar.serving.details import with_categories
from chatbazaar.serving.lists import NUM_NEWEST_CHATS, messages_of_newest_chats
from chatbazaar.sources.lines import line_records, read_line_files, to_lines
from chatbazaar.sources.pages import to_page_documents
from chatbazaar.sources.tables import Tables, open_tables

# The field that serves as the human-readable label for each resource.
LABEL_FIELDS = ("username", "name", "content", "title", "display_name")


def api_records(tables: Tables) -> dict[str, DataFrame]:
    """Return the six resources with the same rows and schemas that the API serves."""
    image_urls = parse_string_array(F.col("image_urls"))
    return {
        "users": tables.active_users,
        "chats": tables.chats,
        "messages": tables.visible_copies.distinct(),
        "marketplace_items": tables.listings.withColumn("image_urls", image_urls),
        "categories": tables.categories,
        "sellers": with_categories(
            tables.seller_profiles,
            tables.seller_categories,
            tables.categories,
            category_fields=("name", "description", "created_at"),
        ),
    }


def export_resources_ndjson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all six resources as tagged NDJSON, using the API's schemas.

    Only active users and visible messages are included. Serialization is lossless, preserving
    microseconds and the distinction between nulls and empty strings. Returns each record's id,
    label, timestamp and price.
    """
    output = output or scratch_path(spark, "resources")
    resources = api_records(open_tables(spark, data_dir))
    union_by_name(to_lines(*resource) for resource in resources.items()).write.text(
        output
    )
    fields = ["id", *LABEL_FIELDS, "sent_at", "created_at", "price"]
    return line_records(read_line_files(spark, output), MAIN_RESOURCES, fields).select(
        "resource",
        "id",
        F.coalesce(*LABEL_FIELDS).alias("label"),
        F.coalesce("sent_at", "created_at").alias("occurred_at"),
        "price",
    )


def export_message_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Export the visible messages, newest first, as one JSON document per page.

    Returns an index with each page's size, first and last id, and pagination fields.
    """
    output = output or scratch_path(spark, "pages")
    messages = open_tables(spark, data_dir).visible_copies.distinct()
    with scratch_scope(spark):
        documents = to_page_documents(messages, newest_first("sent_at"), page_size)
        documents.write.options(**LOSSLESS_JSON_OPTIONS).json(output)
    ids = F.col("items.id")
    return spark.read.json(output, documents.schema).select(
        "page",
        F.array_size(ids).cast("bigint").alias("n_items"),
        F.element_at(ids, 1).alias("first_id"),
        F.element_at(ids, -1).alias("last_id"),
        "has_next",
        "next_page",
        "prev_page",
        "total",
        "total_pages",
    )


def newest_chats_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int = NUM_NEWEST_CHATS,
) -> DataFrame:
    """Export all visible messages of the `n` newest chats as `chat_messages` NDJSON.

    This produces a bounded extract of complete conversations. Returns the messages with their
    chat's position in the newest-first ordering.
    """
    tables = open_tables(spark, data_dir)
    chat_messages = messages_of_newest_chats(tables.chats, tables.visible_copies, n)
    messages = materialize(chat_messages.distinct())
    lines = to_lines(CHAT_MESSAGES.name, CHAT_MESSAGES.conform(messages))
    lines.write.text(output or scratch_path(spark, CHAT_MESSAGES.name))
    return messages.selectExpr(
        "id AS message_id",
        "chat_id",
        "chat_position",
        "sender_id",
        "sent_at",
        "content",
    )
