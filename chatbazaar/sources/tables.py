"""Input tables and the standard views that most jobs start from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar import schemas
from chatbazaar.files import Folder
from chatbazaar.operators.joins import can_broadcast
from chatbazaar.operators.keyed import filter_by_ids
from chatbazaar.operators.sieve import bloom_filter_predicate
from chatbazaar.schemas import Table
from chatbazaar.scratch import materialize
from chatbazaar.sources.database import Database, is_jdbc_url
from chatbazaar.sources.lines import read_line_files
from chatbazaar.sources.pages import read_page_files
from chatbazaar.stores import FolderStore

# Marker key under which a maintained store records the location of its unchanged tables.
SOURCE_MARKER = "source"

# Extracts that may also be stored in their raw format, mapped to (file name, reader).
_RAW_FILES = {
    schemas.API_PAGES.name: ("api_pages.json", read_page_files),
    schemas.EXTRACT_LINES.name: ("extract_lines.ndjson", read_line_files),
}


def is_visible() -> Column:
    """Return a predicate for visible messages: `is_deleted` is false, not true or null."""
    return F.col("is_deleted") == F.lit(False)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by id. Overlapping copy jobs produce exact duplicates.

    The result is partitioned by id, and unused columns are pruned from the scan. When all columns
    are needed, `distinct` gives the same rows without sorting the message text.
    """
    return messages.dropDuplicates(["id"])


def distinct_message_rows(messages: DataFrame) -> DataFrame:
    """Return distinct rows, counting ids first to avoid shuffling most unique messages' text."""
    if can_broadcast(messages):
        return messages.distinct()
    duplicate_ids = materialize(
        messages.groupBy("id").count().filter("count > 1").select("id")
    )
    maybe_duplicate = F.col("id").isNull() | bloom_filter_predicate(
        duplicate_ids, "id"
    ).eqNullSafe(True)
    return messages.filter(~maybe_duplicate).union(
        messages.filter(maybe_duplicate).distinct()
    )


def messages_by_id(messages: DataFrame, references: DataFrame) -> DataFrame:
    """Return the distinct messages in `references.message_id`. Pass only the columns needed.

    Large scans are pruned with a Bloom filter on the ids, so few other rows are shuffled. This
    applies even if the ids appear broadcastable, since Spark can abandon the broadcast once it
    knows their actual size.
    """
    message_ids = references.select("message_id")
    if not can_broadcast(messages):
        messages = messages.filter(bloom_filter_predicate(message_ids, "id"))
    return filter_by_ids(messages.distinct(), message_ids)


def visible_text_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated visible messages that are explicitly of type 'text'."""
    return deduplicate_messages(
        messages.filter(is_visible() & (F.col("message_type") == "text"))
    )


def chats_of_type(chats: DataFrame, chat_type: str) -> DataFrame:
    """Return the `chat_id` of every chat with exactly this type."""
    return chats.filter(F.col("chat_type") == chat_type).select(
        F.col("id").alias("chat_id")
    )


class Tables:
    """Lazy accessors for the input tables, each with its declared schema."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def active_users(self) -> DataFrame:
        return self.users.filter("is_active")

    @property
    def chats(self) -> DataFrame:
        return self.read(schemas.CHATS)

    @property
    def chat_members(self) -> DataFrame:
        return self.read(schemas.CHAT_MEMBERS)

    @property
    def message_copies(self) -> DataFrame:
        """Message rows as stored, including duplicates."""
        return self.read(schemas.MESSAGES)

    @property
    def visible_copies(self) -> DataFrame:
        return self.message_copies.filter(is_visible())

    @property
    def visible_messages(self) -> DataFrame:
        return deduplicate_messages(self.visible_copies)

    @property
    def categories(self) -> DataFrame:
        return self.read(schemas.CATEGORIES)

    @property
    def listings(self) -> DataFrame:
        return self.read(schemas.LISTINGS)

    @property
    def seller_profiles(self) -> DataFrame:
        return self.read(schemas.SELLER_PROFILES)

    @property
    def seller_categories(self) -> DataFrame:
        return self.read(schemas.SELLER_CATEGORIES)

    @property
    def declared_categories(self) -> DataFrame:
        """Seller-category links that reference an existing seller profile."""
        profiles = self.seller_profiles.select(F.col("id").alias("seller_profile_id"))
        return self.seller_categories.join(profiles, "seller_profile_id", "left_semi")

    @property
    def api_pages(self) -> DataFrame:
        return self.read(schemas.API_PAGES)

    @property
    def extract_lines(self) -> DataFrame:
        return self.read(schemas.EXTRACT_LINES)

    @property
    def signups(self) -> DataFrame:
        return self.read(schemas.SIGNUPS)

    @property
    def api_requests(self) -> DataFrame:
        return self.read(schemas.API_REQUESTS)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in a folder, a maintained store, or a database at a `jdbc:` URL.

    A folder holds each table as `<name>.parquet`, a single file or a folder of files. The two
    extracts may instead be raw: `api_pages.json` in the layout described by `read_page_files`, and
    `extract_lines.ndjson` as one file or a folder of files.

    A store is read as of its latest commit. Tables that no request has modified yet are read from
    the source folder of the store's last maintenance run.
    """
    if is_jdbc_url(data_dir):
        database = Database(spark, data_dir)
        return Tables(lambda table: table.conform(database.read(table.name)))
    if FolderStore.exists(spark, data_dir):
        store = FolderStore(spark, data_dir)
        source = store.mark(SOURCE_MARKER)
        return stored_tables(store, open_tables(spark, source) if source else None)

    def read(table: Table) -> DataFrame:
        raw_name, read_raw = _RAW_FILES.get(table.name, (None, None))
        if raw_name and Folder(spark, data_dir).has(raw_name):
            return read_raw(spark, f"{data_dir}/{raw_name}")
        return spark.read.schema(table.ddl).parquet(parquet_path(data_dir, table))

    return Tables(read)


def stored_tables(store: FolderStore, source: Tables | None) -> Tables:
    """Return the tables in `store`, falling back to `source` for any that are missing."""

    def read(table: Table) -> DataFrame:
        is_stored = source is None or table.name in store.tables()
        return store.read(table.name) if is_stored else source.read(table)

    return Tables(read)


def parquet_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"
