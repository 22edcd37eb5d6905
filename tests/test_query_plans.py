"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatbazaar.analytics import queries as analytics
from chatbazaar.graph.contacts import filter_valid_memberships
from chatbazaar.graph.queries import user_communities
from chatbazaar.operators.joins import estimate_size_bytes
from chatbazaar.serving import queries as serving
from chatbazaar.serving.details import detail_documents
from chatbazaar.session import overridden
from chatbazaar.sources.tables import messages_by_id, open_tables


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_query(query, **options):
        query(spark, tiny_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("query", [serving.listing_details, serving.answer_key_lookups])
def test_messages_are_prefiltered_at_scan_and_deduplicated_without_sort_aggregate(
    plan_of, cluster_like, query
):
    plan = plan_of(query)
    assert "SortAggregate" not in plan
    assert re.search(
        r"content:string.*\n\n\(\d+\) Filter\n.*\nCondition : .*[sS]ubquery", plan
    )


def test_search_filters_are_pushed_down(plan_of):
    plan = plan_of(serving.listings_page, chat_id=0, status="sold", min_price=5)
    for predicate in (
        "EqualTo(chat_id,0)",
        "EqualTo(status,sold)",
        "GreaterThanOrEqual(price,5",
    ):
        assert predicate in re.search(r"PushedFilters: (.*)", plan).group(1)


def test_id_filter_is_pushed_down(plan_of):
    assert "In(id, [3,4])" in plan_of(serving.listing_details, ids=[3, 4])


@pytest.mark.parametrize(
    "query",
    [analytics.top_message_senders, analytics.top_sellers, serving.active_users_page],
)
def test_top_n_queries_avoid_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_per_chat_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(analytics.chat_top_sellers)
    )


def test_user_and_chat_ids_are_not_broadcast(plan_of):
    def get_group_memberships(spark, data_dir):
        tables = open_tables(spark, data_dir)
        return filter_valid_memberships(
            tables.chat_members, tables.users, tables.chats, "group"
        )

    assert "Broadcast" not in plan_of(get_group_memberships)


def test_communities_are_joined_to_members_without_broadcast(plan_of):
    assert "Broadcast" not in plan_of(user_communities, min_gain=1)


@pytest.mark.alone
def test_messages_are_prefiltered_even_when_ids_fit_broadcast_threshold(
    spark, tiny_dir, capsys
):
    tables = open_tables(spark, tiny_dir)
    broadcast_threshold = estimate_size_bytes(tables.listings.select("message_id"))
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        messages_by_id(tables.message_copies, tables.listings).explain("formatted")
    assert re.search(r"Condition : .*[sS]ubquery", capsys.readouterr().out)


def test_chat_part_numbering_materializes_only_integer_columns(spark, tiny_dir):
    chats_df = detail_documents(open_tables(spark, tiny_dir))["chats"]
    intermediate_files = [
        path.removeprefix("file://")
        for path in chats_df.inputFiles()
        if tiny_dir not in path
    ]
    column_types = [
        dtype for path in intermediate_files for dtype in pq.read_schema(path).types
    ]
    assert column_types and all(map(pa.types.is_integer, column_types))


def test_message_documents_use_sort_merge_join_for_senders(plan_of):
    def build_message_documents(spark, data_dir):
        return detail_documents(open_tables(spark, data_dir))["messages"]

    assert re.findall(r"\) (\w+Join)", plan_of(build_message_documents)) == [
        "SortMergeJoin"
    ]
