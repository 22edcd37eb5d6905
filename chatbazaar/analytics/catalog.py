"""Definitions of the thirteen analytic tables derived from the six resources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.analytics import marketplace, messaging
from chatbazaar.analytics.tallies import (
    DIMENSIONS,
    count_distinct_messages,
    to_message_counts,
)
from chatbazaar.scratch import materialize
from chatbazaar.session import run_concurrently
from chatbazaar.sources.tables import Tables

# Maps each resource name to a DataFrame with one row per id, except that 'messages' holds
# message counts and 'sellers' has one row per declared category.
Resources = Mapping[str, DataFrame]

# Record fields required by the analytic tables. Long text fields are pruned.
ANALYTIC_FIELDS = (
    "id",
    "username",
    "is_active",
    "created_at",
    "name",
    "chat_type",
    "sender_id",
    "chat_id",
    "sent_at",
    "message_type",
    "seller_id",
    "category_id",
    "price",
    "status",
    "sold_at",
    "category_ids",
)


@dataclass(frozen=True)
class _SummarySpec:
    """An aggregate of one resource, which several reports may share."""

    resource: str
    of: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ReportSpec:
    """An analytic table built from one summary and an optional lookup resource, `names`."""

    shape: Callable[..., DataFrame]
    summary: _SummarySpec
    names: str | None = None

    @property
    def resources(self) -> set[str]:
        return {self.summary.resource, self.names} - {None}

    def build(self, summary: DataFrame, resources: Resources) -> DataFrame:
        return (
            self.shape(summary, resources[self.names])
            if self.names
            else self.shape(summary)
        )


def _build_listing_summary(key: str) -> _SummarySpec:
    return _SummarySpec(
        "marketplace_items", lambda df: marketplace.aggregate_listings(df, key)
    )


_SENDER_CHAT_PAIRS = _SummarySpec("messages", messaging.sender_chat_pairs)
_DAILY_ACTIVITY = _SummarySpec("messages", partial(messaging.presence, period="date"))
_WEEKDAY_ACTIVITY = _SummarySpec(
    "messages", partial(messaging.presence, period="weekday")
)
_HOUR_TYPE_COUNTS = _SummarySpec("messages", messaging.hour_type_counts)
_LISTINGS_BY_SELLER = _build_listing_summary("seller_id")
_LISTINGS_BY_CHAT = _build_listing_summary("chat_id")
_LISTINGS_BY_CATEGORY = _build_listing_summary("category_id")
_LISTINGS_BY_DAY = _SummarySpec("marketplace_items", marketplace.listing_days)
_CATEGORY_DECLARATIONS = _SummarySpec("sellers", marketplace.category_declarations)

REPORTS = {
    "user_statistics": _ReportSpec(
        messaging.user_statistics, _SENDER_CHAT_PAIRS, "users"
    ),
    "chat_statistics": _ReportSpec(
        messaging.chat_statistics, _SENDER_CHAT_PAIRS, "chats"
    ),
    "daily_message_stats": _ReportSpec(
        messaging.daily_message_stats, _DAILY_ACTIVITY, "chats"
    ),
    "hourly_message_stats": _ReportSpec(
        messaging.hourly_message_stats, _HOUR_TYPE_COUNTS
    ),
    "weekday_message_stats": _ReportSpec(
        messaging.weekday_message_stats, _WEEKDAY_ACTIVITY
    ),
    "message_type_summary": _ReportSpec(
        messaging.message_type_summary, _HOUR_TYPE_COUNTS
    ),
    "marketplace_statistics": _ReportSpec(
        marketplace.marketplace_statistics, _LISTINGS_BY_CATEGORY
    ),
    "top_sellers": _ReportSpec(marketplace.top_sellers, _LISTINGS_BY_SELLER, "users"),
    "category_statistics": _ReportSpec(
        marketplace.category_statistics, _LISTINGS_BY_CATEGORY, "categories"
    ),
    "seller_statistics": _ReportSpec(
        marketplace.seller_statistics, _LISTINGS_BY_SELLER, "users"
    ),
    "chat_marketplace_stats": _ReportSpec(
        marketplace.chat_marketplace_stats, _LISTINGS_BY_CHAT, "chats"
    ),
    "daily_marketplace_stats": _ReportSpec(
        marketplace.daily_marketplace_stats, _LISTINGS_BY_DAY
    ),
    "seller_category_stats": _ReportSpec(
        marketplace.seller_category_stats, _CATEGORY_DECLARATIONS, "categories"
    ),
}


def load_operational_resources(tables: Tables) -> Resources:
    """Load the resources as the API would serve them: active users and visible messages only.

    Messages are deduplicated once, on the required columns only, and shared by all summaries.
    """
    return _LazyResources(
        users=lambda: tables.active_users,
        chats=lambda: tables.chats,
        messages=lambda: materialize(
            count_distinct_messages(tables.visible_copies, *DIMENSIONS)
        ),
        marketplace_items=lambda: tables.listings,
        categories=lambda: tables.categories,
        sellers=lambda: tables.declared_categories,
    )


def split_records_by_resource(records: DataFrame) -> Resources:
    """Split a mixed DataFrame of typed records into resources by its `resource` column."""

    def filter_resource(resource: str) -> DataFrame:
        return records.filter(F.col("resource") == resource)

    return {
        **{
            name: filter_resource(name)
            for name in ("users", "chats", "marketplace_items", "categories")
        },
        "messages": to_message_counts(filter_resource("messages")),
        "sellers": filter_resource("sellers").select(
            F.explode("category_ids").alias("category_id")
        ),
    }


def build_analytic_tables(
    resources: Resources, table_names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Build the requested analytic tables, computing each shared summary only once."""
    reports = {name: REPORTS[name] for name in table_names}
    usage_counts = Counter(report.summary for report in reports.values())
    summaries = {spec: spec.of(resources[spec.resource]) for spec in usage_counts}
    shared_specs = [spec for spec, count in usage_counts.items() if count > 1]
    spark = next(iter(summaries.values())).sparkSession
    materialized = run_concurrently(
        spark, [partial(materialize, summaries[spec]) for spec in shared_specs]
    )
    summaries.update(zip(shared_specs, materialized))
    return {
        name: report.build(summaries[report.summary], resources)
        for name, report in reports.items()
    }


class _LazyResources(dict):
    """Loads each resource on first access, so a job reads only the tables it needs."""

    def __init__(self, **openers: Callable[[], DataFrame]):
        super().__init__()
        self._openers = openers

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._openers[name]()
        return self[name]
