"""Tests for list and search parameters that the SQL definitions leave at their defaults."""

from __future__ import annotations

from collections import Counter

import pytest

from chatbazaar.definitions import get_sql_definition
from chatbazaar.scratch import materialize
from chatbazaar.serving import queries, search
from tests.support import (
    assert_same_rows,
    collect_dicts,
    request,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def ids_in_order(page_df):
    return [row_id for _, row_id in collect_sorted_tuples(page_df, "position", "id")]


@pytest.mark.parametrize(
    ("query", "options", "source", "order"),
    [
        (
            queries.chats_page,
            {"chat_type": "group"},
            "chats WHERE chat_type = 'group'",
            None,
        ),
        (queries.chats_page, {"chat_type": ""}, "chats", None),
        (queries.categories_page, {}, "marketplace_categories", "name"),
        (
            queries.messages_page,
            {"chat_id": 1},
            "(SELECT DISTINCT * FROM messages) WHERE chat_id = 1 AND NOT is_deleted",
            "sent_at DESC NULLS FIRST",
        ),
        (
            queries.sellers_page,
            {"category_id": 1},
            "seller_profiles JOIN seller_categories ON seller_profile_id = id AND category_id = 1",
            None,
        ),
        (
            queries.listings_page,
            {"category_id": 0},
            "marketplace_items WHERE category_id = 0",
            None,
        ),
        (
            queries.listings_page,
            {
                "chat_id": 1,
                "min_price": 0.16,
                "max_price": 600.01,
                "status": "",
                "term": "",
            },
            "marketplace_items WHERE chat_id = 1 AND price BETWEEN 0.16 AND 600.01",
            None,
        ),
        (
            queries.listings_page,
            {"seller_id": 1, "term": "úNiCo"},
            "marketplace_items WHERE seller_id = 1 AND concat(title, description) LIKE '%ÚNICO%'",
            None,
        ),
    ],
)
def test_filtered_list_returns_second_page(
    spark, messy_dir, query, options, source, order
):
    sql = (
        f"SELECT id FROM {source} ORDER BY {order or 'created_at DESC NULLS FIRST'}, id"
    )
    expected = [row["id"] for row in run_sql(messy_dir, sql)]
    page_df = query(spark, messy_dir, page=2, page_size=3, **options)
    assert ids_in_order(page_df) == expected[3:6]
    assert set(collect_sorted_tuples(page_df, "total")) == {(len(expected),)}


@pytest.mark.parametrize("page", [1, 9])
def test_keyset_pagination_matches_offset_pagination(spark, messy_dir, page):
    current_ids, next_ids = (
        ids_in_order(
            queries.messages_page(
                spark, messy_dir, chat_id=1, page=page_num, page_size=3
            )
        )
        for page_num in (page, page + 1)
    )
    assert len(next_ids) == 3
    assert (
        ids_in_order(queries.messages_after(spark, messy_dir, current_ids[-1], 3))
        == next_ids
    )


def test_messages_page_raises_for_missing_chat(spark, messy_dir):
    with pytest.raises(LookupError):
        queries.messages_page(spark, messy_dir, chat_id=10**9)


@pytest.mark.parametrize(
    "view",
    [
        queries.chat_with_members,
        queries.message_with_sender,
        queries.listing_details,
        queries.seller_with_categories,
    ],
)
def test_detail_view_filters_by_ids(spark, messy_dir, view):
    expected = [
        row
        for row in collect_sorted_tuples(view(spark, messy_dir))
        if row[0] in (0, 1, 2)
    ]
    assert (
        expected
        and collect_sorted_tuples(view(spark, messy_dir, ids=[0, 1, 2, 10**9]))
        == expected
    )


def test_rows_by_id_removes_duplicates(spark, tmp_path):
    data_dir = write_tables(tmp_path, messages=[{"id": 1}, {"id": 1}, {"id": 2}])
    assert collect_sorted_tuples(
        queries.rows_by_id(spark, data_dir, "messages", [1, 3]), "id"
    ) == [(1,)]


@pytest.mark.alone
def test_search_with_many_terms_avoids_cross_join(spark, tmp_path, monkeypatch):
    listings = [
        {"id": n, "seller_id": n, "title": f"Lamp no{n}e{'!' * (n % 40)}"}
        for n in range(500)
    ]
    searches = [
        *(({"term": f"NO{n}e"}, None) for n in range(1_000)),
        *(({"term": "%".join("_" * n)}, None) for n in range(1, 60)),
        *(
            ({"term": term}, n)
            for n in range(30)
            for term in ("a", "l_m", f"p{'_' * n}!")
        ),
    ]
    requests = [
        request(n, "search_listings", body, user_id=seller_id)
        for n, (body, seller_id) in enumerate(searches)
    ]
    data_dir = write_tables(tmp_path, marketplace_items=listings, api_requests=requests)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(search, "materialize", materialize_spy)
    results_df = queries.answer_listing_searches(spark, data_dir)
    assert_same_rows(
        results_df,
        run_sql(data_dir, get_sql_definition(queries.answer_listing_searches)),
    )
    max_row_count = max(df.count() for df in materialized_dfs if "id" in df.columns)
    assert max_row_count < len(listings) * len(searches) / 100


def test_listing_candidate_sample_is_representative(spark, large_dir):
    eligible = run_sql(
        large_dir,
        """SELECT DISTINCT m.id AS message_id, sender_id, chat_id, sent_at
        FROM messages m JOIN chats c ON c.id = chat_id
        WHERE NOT is_deleted AND message_type = 'text' AND chat_type = 'group'""",
    )
    sample = collect_dicts(queries.sample_listing_candidates(spark, large_dir))
    distinct_sample = {tuple(row.values()) for row in sample}
    assert len(distinct_sample) == len(sample) == 10_000
    assert distinct_sample <= {tuple(row.values()) for row in eligible}
    for key_fn in (lambda row: row["chat_id"], lambda row: str(row["sent_at"])[:7]):
        sample_counts = Counter(map(key_fn, sample))
        for group, count in Counter(map(key_fn, eligible)).items():
            assert sample_counts[group] / len(sample) == pytest.approx(
                count / len(eligible), abs=0.025
            )
