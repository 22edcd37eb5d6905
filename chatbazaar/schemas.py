"""Schemas and primary keys for every table that the library reads or maintains."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """Table definition: name, primary key, columns with their SQL types and required columns."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def row_key(self) -> Column:
        """Return the primary key as a colon-separated string column."""
        return F.concat_ws(
            ":", *(F.col(name).cast("string") for name in self.key)
        ).alias("row_key")

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the schema's columns in order, followed by `extra_cols`."""
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_cols)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


PRICE = "decimal(10,2)"
MONEY_TOTAL = "decimal(18,2)"

# Operational tables: copies of the service's database.

USERS = Table(
    "users",
    key=("id",),
    required=("id", "username", "email", "full_name"),
    columns={
        "id": "bigint",
        "username": "string",
        "email": "string",
        "full_name": "string",
        "phone_number": "string",
        "bio": "string",
        "avatar_url": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "last_seen": "timestamp",
    },
)
CHATS = Table(
    "chats",
    key=("id",),
    required=("id", "chat_type"),
    columns={
        "id": "bigint",
        "name": "string",
        "chat_type": "string",
        "description": "string",
        "avatar_url": "string",
        "created_at": "timestamp",
        "created_by": "bigint",
    },
)
CHAT_MEMBERS = Table(
    "chat_members",
    key=("user_id", "chat_id"),
    required=("user_id", "chat_id"),
    columns={"user_id": "bigint", "chat_id": "bigint", "joined_at": "timestamp"},
)
MESSAGES = Table(
    "messages",
    key=("id",),
    required=("id", "content", "sender_id", "chat_id"),
    columns={
        "id": "bigint",
        "content": "string",
        "sender_id": "bigint",
        "chat_id": "bigint",
        "sent_at": "timestamp",
        "edited_at": "timestamp",
        "is_deleted": "boolean",
        "message_type": "string",
    },
)
CATEGORIES = Table(
    "marketplace_categories",
    key=("id",),
    required=("id", "name"),
    columns={
        "id": "bigint",
        "name": "string",
        "description": "string",
        "created_at": "timestamp",
    },
)
LISTINGS = Table(
    "marketplace_items",
    key=("id",),
    required=("id", "message_id", "seller_id", "chat_id", "title", "price"),
    columns={
        "id": "bigint",
        "message_id": "bigint",
        "seller_id": "bigint",
        "chat_id": "bigint",
        "category_id": "bigint",
        "title": "string",
        "description": "string",
        "price": PRICE,
        "currency": "string",
        "image_urls": "string",
        "status": "string",
        "is_negotiable": "boolean",
        "current_price": PRICE,
        "created_at": "timestamp",
        "sold_at": "timestamp",
    },
)
SELLER_PROFILES = Table(
    "seller_profiles",
    key=("id",),
    required=("id", "user_id"),
    columns={
        "id": "bigint",
        "user_id": "bigint",
        "display_name": "string",
        "bio": "string",
        "location": "string",
        "contact_info": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
)
SELLER_CATEGORIES = Table(
    "seller_categories",
    key=("seller_profile_id", "category_id"),
    required=("seller_profile_id", "category_id"),
    columns={
        "seller_profile_id": "bigint",
        "category_id": "bigint",
        "linked_at": "timestamp",
    },
)

OPERATIONAL_TABLES = _index_by_name(
    USERS,
    CHATS,
    CHAT_MEMBERS,
    MESSAGES,
    CATEGORIES,
    LISTINGS,
    SELLER_PROFILES,
    SELLER_CATEGORIES,
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column that references the id of `target`.

    Deleting the referenced row behaves as ON DELETE CASCADE if `cascades` is true, and as
    ON DELETE SET NULL otherwise.
    """

    table: Table
    column: str
    target: Table
    cascades: bool = True

    @property
    def name(self) -> str:
        return f"{self.table.name}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey(CHATS, "created_by", USERS, cascades=False),
    ForeignKey(CHAT_MEMBERS, "user_id", USERS),
    ForeignKey(CHAT_MEMBERS, "chat_id", CHATS),
    ForeignKey(MESSAGES, "sender_id", USERS),
    ForeignKey(MESSAGES, "chat_id", CHATS),
    ForeignKey(LISTINGS, "message_id", MESSAGES),
    ForeignKey(LISTINGS, "seller_id", USERS),
    ForeignKey(LISTINGS, "chat_id", CHATS),
    ForeignKey(LISTINGS, "category_id", CATEGORIES, cascades=False),
    ForeignKey(SELLER_PROFILES, "user_id", USERS),
    ForeignKey(SELLER_CATEGORIES, "seller_profile_id", SELLER_PROFILES),
    ForeignKey(SELLER_CATEGORIES, "category_id", CATEGORIES),
)

# Unique constraints other than the primary keys.
UNIQUE_COLUMNS = (
    (USERS, "username"),
    (USERS, "email"),
    (CATEGORIES, "name"),
    (LISTINGS, "message_id"),
    (SELLER_PROFILES, "user_id"),
)


def _document_table(table: Table, **nested_columns: str) -> Table:
    return Table(table.name, table.key, {**table.columns, **nested_columns})


# API detail documents: all columns of the base table, with related records nested in full.
DETAIL_DOCUMENTS = _index_by_name(
    _document_table(CHATS, part="int", members=f"array<struct<{USERS.ddl}>>"),
    _document_table(MESSAGES, sender=f"struct<{USERS.ddl}>"),
    _document_table(
        LISTINGS,
        image_urls="array<string>",
        seller=f"struct<{USERS.ddl}>",
        message=f"struct<{MESSAGES.ddl}>",
    ),
    _document_table(SELLER_PROFILES, categories=f"array<struct<{CATEGORIES.ddl}>>"),
)

# Landing tables: API responses, extract lines and request logs.

API_PAGES = Table(
    "api_pages",
    key=("fetch_id",),
    columns={
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "resource": "string",
        "page": "int",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
EXTRACT_LINES = Table(
    "extract_lines", key=("line_no",), columns={"line_no": "bigint", "line": "string"}
)
SIGNUPS = Table(
    "signups",
    key=("signup_id",),
    columns={
        "signup_id": "bigint",
        "received_at": "timestamp",
        "username": "string",
        "email": "string",
        "full_name": "string",
        "phone_number": "string",
        "bio": "string",
    },
)
REQUEST_BODY = {
    "name": "string",
    "chat_type": "string",
    "description": "string",
    "content": "string",
    "message_type": "string",
    "title": "string",
    "price": PRICE,
    "current_price": PRICE,
    "currency": "string",
    "image_urls": "array<string>",
    "is_negotiable": "boolean",
    "status": "string",
    "display_name": "string",
    "bio": "string",
    "location": "string",
    "contact_info": "string",
    "min_price": PRICE,
    "max_price": PRICE,
    "term": "string",
}
API_REQUESTS = Table(
    "api_requests",
    key=("request_id",),
    columns={
        "request_id": "bigint",
        "received_at": "timestamp",
        "kind": "string",
        "user_id": "bigint",
        "chat_id": "bigint",
        "message_id": "bigint",
        "item_id": "bigint",
        "category_id": "bigint",
        "profile_id": "bigint",
        "member_ids": "array<bigint>",
        "category_ids": "array<bigint>",
        "body": f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in REQUEST_BODY.items())}>",
        "sent_fields": "array<string>",
    },
)

INPUT_TABLES = {
    **OPERATIONAL_TABLES,
    **_index_by_name(API_PAGES, EXTRACT_LINES, SIGNUPS, API_REQUESTS),
}

# Resources: schemas of the records returned by the service's API.


def _resource_table(name: str, table: Table, **columns: str) -> Table:
    return Table(name, table.key, {**table.columns, **columns}, table.required)


MAIN_RESOURCES = _index_by_name(
    USERS,
    CHATS,
    MESSAGES,
    _resource_table("marketplace_items", LISTINGS, image_urls="array<string>"),
    _resource_table("categories", CATEGORIES),
    _resource_table("sellers", SELLER_PROFILES, category_ids="array<bigint>"),
)
CHAT_MESSAGES = _resource_table("chat_messages", MESSAGES)
RESOURCES = {**MAIN_RESOURCES, CHAT_MESSAGES.name: CHAT_MESSAGES}

# Analytic tables, read by dashboards. The first column is the primary key.


def _analytic_table(name: str, /, **columns: str) -> Table:
    return Table(name, (next(iter(columns)),), {**columns, "updated_at": "timestamp"})


MARKETPLACE_HISTORY = _analytic_table(
    "marketplace_statistics",
    id="bigint",
    run_id="string",
    total_items="bigint",
    active_items="bigint",
    sold_items="bigint",
    cancelled_items="bigint",
    total_revenue=MONEY_TOTAL,
    average_price=PRICE,
)
ANALYTIC_TABLES = _index_by_name(
    _analytic_table(
        "user_statistics",
        user_id="bigint",
        username="string",
        total_messages_sent="bigint",
        chats_participated="bigint",
        last_message_date="timestamp",
        is_active="boolean",
        created_at="timestamp",
    ),
    _analytic_table(
        "chat_statistics",
        chat_id="bigint",
        chat_name="string",
        chat_type="string",
        total_messages="bigint",
        unique_senders="bigint",
        first_message_date="timestamp",
        last_message_date="timestamp",
        created_at="timestamp",
    ),
    _analytic_table(
        "daily_message_stats",
        date="date",
        total_messages="bigint",
        unique_users="bigint",
        unique_chats="bigint",
        private_messages="bigint",
        group_messages="bigint",
    ),
    _analytic_table("hourly_message_stats", hour="int", total_messages="bigint"),
    _analytic_table(
        "weekday_message_stats",
        weekday="int",
        weekday_name="string",
        total_messages="bigint",
        unique_users="bigint",
        unique_chats="bigint",
    ),
    _analytic_table(
        "message_type_summary", message_type="string", total_count="bigint"
    ),
    MARKETPLACE_HISTORY,
    _analytic_table(
        "top_sellers",
        seller_id="bigint",
        username="string",
        items_sold="bigint",
        total_revenue=MONEY_TOTAL,
    ),
    _analytic_table(
        "category_statistics",
        category_id="bigint",
        category_name="string",
        total_items="bigint",
        active_items="bigint",
        sold_items="bigint",
        cancelled_items="bigint",
        avg_price="double",
    ),
    _analytic_table(
        "seller_statistics",
        seller_id="bigint",
        username="string",
        total_items_listed="bigint",
        active_items="bigint",
        sold_items="bigint",
        avg_listing_price="double",
        total_listed_value=MONEY_TOTAL,
        total_sold_value=MONEY_TOTAL,
    ),
    _analytic_table(
        "chat_marketplace_stats",
        chat_id="bigint",
        chat_name="string",
        total_items="bigint",
        active_items="bigint",
        sold_items="bigint",
    ),
    _analytic_table(
        "daily_marketplace_stats",
        date="date",
        items_listed="bigint",
        items_sold="bigint",
        avg_listing_price="double",
    ),
    _analytic_table(
        "seller_category_stats",
        category_id="bigint",
        category_name="string",
        sellers_count="bigint",
    ),
)
ETL_RUNS = Table(
    "etl_runs",
    key=("id",),
    columns={
        "id": "bigint",
        "run_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "notes": "string",
    },
)
