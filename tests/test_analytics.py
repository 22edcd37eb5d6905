"""Tests for the analytic tables on small datasets with known results, and for approximations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from chatbazaar import schemas
from chatbazaar.analytics import marketplace, queries
from chatbazaar.analytics.catalog import (
    build_analytic_tables,
    load_operational_resources,
)
from chatbazaar.sources.tables import open_tables
from tests.support import (
    parse_utc,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

MESSAGE_COLUMNS = (
    "id",
    "sender_id",
    "chat_id",
    "sent_at",
    "is_deleted",
    "message_type",
)
MESSAGES = [
    (100, 1, 10, "2024-01-01T10:00", False, "text"),
    (100, 1, 10, "2024-01-01T10:00", False, "text"),
    (101, 1, 11, "2024-01-01T10:30:00.5", False, "image"),
    (102, 2, 10, "2024-01-02T23:59:59", False, "text"),
    (103, 4, 10, "2024-01-07T00:00", False, "text"),
    (104, 2, 99, "2024-01-02T05:00", False, None),
    (105, 2, 10, None, False, "text"),
    (106, 1, 10, "2024-01-03T08:00", True, "text"),
    (107, 1, 10, "2024-01-03T08:00", None, "text"),
]
LISTING_COLUMNS = (
    "id",
    "seller_id",
    "chat_id",
    "category_id",
    "price",
    "status",
    "created_at",
    "sold_at",
)
LISTINGS = [
    (1, 1, 10, 1, 100, "sold", "2024-01-01", "2024-01-03"),
    (2, 1, 10, 1, None, "active", "2024-01-01", None),
    (3, 1, 11, None, 50, "cancelled", "2024-01-02", None),
    (4, 2, 10, 2, 0, "sold", "2024-01-02", "2024-01-02"),
    (5, 0, 98, 7, 30, "pending", None, None),
]
EXPECTED = {
    "user_statistics": [
        (1, "ana", 2, 2, parse_utc("2024-01-01T10:30:00.5"), True, None),
        (2, "bob", 3, 2, parse_utc("2024-01-02T23:59:59"), True, None),
        (3, "carl", 0, 0, None, True, None),
    ],
    "chat_statistics": [
        (
            10,
            "Team",
            "group",
            4,
            3,
            parse_utc("2024-01-01T10:00"),
            parse_utc("2024-01-07"),
            None,
        ),
        (
            11,
            "Chat Privado",
            "private",
            1,
            1,
            *[parse_utc("2024-01-01T10:30:00.5")] * 2,
            None,
        ),
        (12, "Chat Privado", "private", 0, 0, None, None, None),
    ],
    "daily_message_stats": [
        (date(2024, 1, 1), 2, 1, 2, 1, 1),
        (date(2024, 1, 2), 2, 1, 2, 1, 1),
        (date(2024, 1, 7), 1, 1, 1, 0, 1),
    ],
    "hourly_message_stats": [(0, 1), (5, 1), (10, 2), (23, 1)],
    "weekday_message_stats": [
        (0, "Mon", 2, 1, 2),
        (1, "Tue", 2, 1, 2),
        (2, "Wed", 0, 0, 0),
        (3, "Thu", 0, 0, 0),
        (4, "Fri", 0, 0, 0),
        (5, "Sat", 0, 0, 0),
        (6, "Sun", 1, 1, 1),
    ],
    "message_type_summary": [("image", 1), ("text", 5)],
    "marketplace_statistics": [(5, 1, 2, 1, 100, 45.0)],
    "top_sellers": [(1, 1, "ana", 1, 100), (2, 2, "bob", 1, 0), (3, 0, "User 0", 0, 0)],
    "category_statistics": [
        (1, "Books", 2, 1, 1, 0, 100.0),
        (2, "Bikes", 1, 0, 1, 0, 0.0),
        (7, None, 1, 0, 0, 0, 30.0),
    ],
    "seller_statistics": [
        (0, "User 0", 1, 0, 0, 30.0, 30, 0),
        (1, "ana", 3, 1, 1, 75.0, 150, 100),
        (2, "bob", 1, 0, 1, 0.0, 0, 0),
    ],
    "chat_marketplace_stats": [
        (10, "Team", 3, 1, 2),
        (11, "Chat Privado", 1, 0, 0),
        (98, None, 1, 0, 0),
    ],
    "daily_marketplace_stats": [
        (date(2024, 1, 1), 2, 0, 50.0),
        (date(2024, 1, 2), 2, 1, 25.0),
        (date(2024, 1, 3), 0, 1, 0.0),
    ],
    "seller_category_stats": [(1, "Books", 2), (2, "Bikes", 1)],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        users=[
            {"id": user_id, "username": name, "is_active": name != "dan"}
            for user_id, name in enumerate(["ana", "bob", "carl", "dan"], start=1)
        ],
        chats=[
            {"id": 10, "name": "Team", "chat_type": "group"},
            {"id": 11, "name": None, "chat_type": "private"},
            {"id": 12, "name": "", "chat_type": "private"},
        ],
        messages=[dict(zip(MESSAGE_COLUMNS, row)) for row in MESSAGES],
        marketplace_items=[dict(zip(LISTING_COLUMNS, row)) for row in LISTINGS],
        marketplace_categories=[{"id": 1, "name": "Books"}, {"id": 2, "name": "Bikes"}],
        seller_profiles=[{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}],
        seller_categories=[
            {"seller_profile_id": profile_id, "category_id": category_id}
            for profile_id, category_id in [(1, 1), (1, 2), (2, 1), (9, 1)]
        ],
    )


@pytest.mark.parametrize("name", schemas.ANALYTIC_TABLES)
def test_analytic_table(spark, example_dir, name):
    resources = load_operational_resources(open_tables(spark, example_dir))
    assert (
        collect_sorted_tuples(build_analytic_tables(resources, [name])[name])
        == EXPECTED[name]
    )


def test_top_sellers_ranks_by_listing_count(spark, example_dir):
    tables = open_tables(spark, example_dir)
    totals_df = marketplace.aggregate_listings(tables.listings, "seller_id")
    assert collect_sorted_tuples(
        marketplace.top_sellers(totals_df, tables.users, by="listed", n=2)
    ) == [
        (1, 1, "ana", 3, Decimal("100.00")),
        (2, 0, "User 0", 1, Decimal("0.00")),
    ]


def test_seller_filter_applies_to_counts_but_not_ranking(spark, example_dir):
    def get_overview(query, **filters):
        return [
            (row["total_items"], [seller["username"] for seller in row["top_sellers"]])
            for row in collect_dicts(query(spark, example_dir, **filters))
        ]

    assert get_overview(queries.marketplace_overview, seller_id=0) == [
        (1, ["ana", "bob"])
    ]
    assert get_overview(queries.marketplace_overview, chat_id=11) == [(1, [])]
    assert get_overview(queries.marketplace_overview, chat_id=0) == [(0, [])]
    assert get_overview(queries.chat_top_sellers, chat_id=10, seller_id=2) == [
        (1, ["ana", "bob"])
    ]


def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark, tmp_path):
    events = [
        (2, "2024-01-01T23:45"),
        (1, "2024-01-02T00:15"),
        (1, "2024-01-02T00:45:00.000001"),
    ]
    messages = [
        {"id": n, "sender_id": s, "sent_at": t} for n, (s, t) in enumerate(events)
    ]
    sessions_df = queries.chat_sessions(
        spark, write_tables(tmp_path, messages=messages)
    )
    columns = ("session_no", "n_messages", "n_senders", "opened_by")
    assert collect_sorted_tuples(sessions_df, *columns) == [(1, 2, 2, 2), (2, 1, 1, 1)]


def test_approx_active_counts_are_within_tolerance(spark, large_dir):
    exact = run_sql(
        large_dir,
        """SELECT period, count(DISTINCT sender_id) AS users, count(DISTINCT chat_id) AS chats
        FROM (
            SELECT *, unnest([strftime(sent_at, '%Y-%m-%d'), strftime(sent_at, '%Y-%m'), 'all'])
                AS period
            FROM messages WHERE NOT is_deleted AND sent_at IS NOT NULL
        ) GROUP BY period""",
    )
    estimates = {
        row["period"]: row
        for row in collect_dicts(queries.approx_active_counts(spark, large_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["period"]]
        assert (
            estimate["grain"] == {10: "day", 7: "month", 3: "all"}[len(row["period"])]
        )
        assert estimate["unique_users"] == pytest.approx(row["users"], rel=0.05, abs=2)
        assert estimate["unique_chats"] == pytest.approx(row["chats"], rel=0.05, abs=2)


def test_rollups_include_stored_sketches_from_earlier_days(spark, tmp_path):
    for day, senders in {"2024-01-01": [1, 2], "2024-01-02": [2, 3]}.items():
        messages = [{"id": s, "sender_id": s, "sent_at": day} for s in senders]
        data_dir = write_tables(tmp_path / day, messages=messages)
        counts_df = queries.approx_active_counts(
            spark, data_dir, str(tmp_path / "store")
        )
    assert collect_sorted_tuples(counts_df.filter("grain <> 'day'")) == [
        ("all", "all", 3, 1),
        ("month", "2024-01", 3, 1),
    ]


def test_late_arriving_message_merges_into_stored_daily_sketch(spark, tmp_path, store):
    for senders in (range(100), [500]):
        messages = [{"id": s, "sender_id": s, "sent_at": "2024-01-01"} for s in senders]
        counts_df = queries.approx_active_counts(
            spark, write_tables(tmp_path, messages=messages), store
        )
    assert collect_sorted_tuples(counts_df.filter("grain = 'day'"), "unique_users") == [
        (101,)
    ]


def test_approx_price_quantiles_are_within_rank_tolerance(spark, large_dir):
    exact = run_sql(
        large_dir,
        """SELECT category_id, coalesce(currency, 'USD') AS currency,
            list(price ORDER BY price) AS prices
        FROM marketplace_items WHERE category_id IS NOT NULL AND price > 0 GROUP BY 1, 2""",
    )
    prices_by_group = {
        (row["category_id"], row["currency"]): row["prices"] for row in exact
    }
    for row in collect_dicts(queries.approx_price_quantiles(spark, large_dir)):
        prices = prices_by_group.pop((row["category_id"], row["currency"]))
        n = len(prices)
        assert (row["n_items"], row["min_price"], row["max_price"]) == (
            n,
            prices[0],
            prices[-1],
        )
        for percentile in (25, 50, 75, 95):
            lo, hi = (
                find(prices, row[f"p{percentile}"])
                for find in (bisect_left, bisect_right)
            )
            assert lo < hi
            assert lo - 0.01 * n <= percentile / 100 * n <= hi + 0.01 * n + 1
    assert not prices_by_group
