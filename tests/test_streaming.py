"""Tests for streaming jobs, including batch parity and crash recovery, using synthetic data."""

from __future__ import annotations

import os
import time
import uuid

import pytest
from chatbazaar.errors import ValidationError
from chatbazaar.schemas import ANALYTIC_TABLES, MESSAGES
from chatbazaar.sources.database import create_embedded_database
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import FolderStore, open_store
from chatbazaar.streaming import jobs, messages
from chatbazaar.streaming.feeds import read_feed
from chatbazaar.streaming.runtime import Sink, report_upsert
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    make_extract_line,
    run_sql,
    read_rows,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    jobs.stream_etl_run: "extract_lines",
    jobs.stream_route_envelopes: "extract_lines",
    jobs.stream_dedup_messages: "messages",
    jobs.stream_daily_messages: "messages",
    jobs.stream_hourly_and_types: "messages",
    jobs.stream_user_statistics: "messages",
    jobs.stream_chat_statistics: "messages",
    jobs.stream_marketplace_totals: "marketplace_items",
    jobs.stream_daily_marketplace: "marketplace_items",
    jobs.stream_listing_notifications: "marketplace_items",
    jobs.stream_listing_updates: "api_requests",
}


def test_latest_record_is_kept_when_lines_arrive_out_of_order(spark, tmp_path):
    def make_message(line_no, message_id, day):
        return make_extract_line(
            line_no,
            "messages",
            id=message_id,
            sender_id=1,
            chat_id=5,
            sent_at=f"{day}T10:00:00",
        )

    batches = [
        [
            make_extract_line(1, "users", id=1, username="ana"),
            make_message(2, 1, "2024-01-01"),
            make_message(3, 2, "2024-01-09"),
            make_extract_line(4, "marketplace_items", id=1, seller_id=2, price=5),
        ],
        [
            make_message(20, 2, "2024-01-02"),
            make_extract_line(21, "marketplace_items", id=1, seller_id=1, price="7.5"),
        ],
        [
            make_message(10, 2, "2024-01-08"),
            make_extract_line(22, "chats", id=5, chat_type="group"),
            make_extract_line(23, "users", id=1, username="anita"),
        ],
    ]
    store_dir = tmp_path / "store"
    feed_dir = tmp_path / "feed"
    for batch_id, rows in enumerate(batches):
        write_rows(feed_dir / f"{batch_id}.parquet", "extract_lines", rows)
        sellers_df = jobs.stream_etl_run(
            spark, str(tmp_path), str(store_dir), str(feed_dir)
        )
    assert collect_sorted_tuples(
        sellers_df, "seller_id", "username", "avg_listing_price"
    ) == [(1, "anita", 7.5)]
    store = FolderStore(spark, str(store_dir))
    daily_stats_df = store.read("daily_message_stats").selectExpr(
        "day(date)", "group_messages"
    )
    assert collect_sorted_tuples(daily_stats_df) == [(1, 1), (2, 1)]
    user_stats_df = store.read("user_statistics").selectExpr(
        "total_messages_sent", "day(last_message_date)"
    )
    assert collect_sorted_tuples(user_stats_df) == [(2, 2)]


def test_ndjson_feed_is_processed_in_filename_order(spark, tmp_path):
    def make_listing(price):
        return make_extract_line(
            0, "marketplace_items", id=1, seller_id=1, price=price
        )["line"]

    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "b.ndjson").write_text(
        f"{make_listing(2)}\n{{\n{make_listing(3)}\n"
    )
    (tmp_path / "feed" / "a.ndjson").write_text(make_listing(1))
    job_kwargs = {
        "data_dir": str(tmp_path),
        "feed": str(tmp_path / "feed"),
        "text": True,
    }
    assert collect_sorted_tuples(
        jobs.stream_etl_run(spark, **job_kwargs), "total_listed_value"
    ) == [(3,)]
    routed_df = jobs.stream_route_envelopes(spark, **job_kwargs)
    assert collect_sorted_tuples(routed_df, "destination", "lines") == [
        ("marketplace_items", 3),
        ("rejected", 1),
    ]


def test_backfill_reads_multi_file_table_in_place(spark, tmp_path):
    for index in range(6):
        file = tmp_path / "messages.parquet" / f"{index}.parquet"
        write_rows(file, "messages", [{"id": index}, {"id": 0}])
    deduped_df = jobs.stream_dedup_messages(
        spark, str(tmp_path), str(tmp_path / "store")
    )
    assert collect_sorted_tuples(deduped_df, "id") == [(index,) for index in range(6)]
    assert len(list(tmp_path.glob("store/_streams/*/checkpoint/commits/[0-9]"))) == 3
    assert not list(tmp_path.glob("store/_streams/*/files-*"))


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (jobs.stream_marketplace_totals, "max(total_items)"),
        (jobs.stream_route_envelopes, "sum(lines)"),
        (jobs.stream_hourly_and_types, "sum(total_messages)"),
    ],
)
def test_stream_ingests_files_added_to_single_file_directory(
    spark, tmp_path, store, job, count
):
    table, totals = SOURCE_TABLE_BY_JOB[job], []
    for batch_id in range(4):
        keys = range(3 * batch_id, 3 * batch_id + 3)
        rows = [
            (
                make_extract_line(n, "users", id=n)
                if table == "extract_lines"
                else {"id": n}
            )
            for n in keys
        ]
        write_rows(tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, rows)
        totals += collect_sorted_tuples(
            job(spark, str(tmp_path), store).selectExpr(count)
        )
    assert totals == [(3,), (6,), (9,), (12,)]


def test_partitioned_table_is_read_in_place(spark, tmp_path, store):
    messages_df = MESSAGES.conform(
        create_df(spark, MESSAGES.ddl, [{"id": n, "chat_id": 7 + n} for n in (0, 1)])
    )
    dated_df = messages_df.selectExpr("*", "'2024-01-01' AS day")
    dated_df.write.parquet(
        str(tmp_path / "messages.parquet"), partitionBy=["day", "chat_id"]
    )
    deduped_df = jobs.stream_dedup_messages(spark, str(tmp_path), store)
    assert collect_sorted_tuples(deduped_df, "id", "chat_id") == [(0, 7), (1, 8)]
    assert not list(tmp_path.glob("store/_streams/*/files-*"))


def test_stream_rejects_modified_file_or_different_source(spark, tmp_path, store):
    jobs.stream_dedup_messages(
        spark, write_tables(tmp_path, messages=[{"id": 1}]), store
    )
    with pytest.raises(ValidationError, match="new store"):
        jobs.stream_dedup_messages(
            spark, str(tmp_path), store, feed=str(tmp_path / "feed")
        )
    with pytest.raises(ValidationError, match="has changed"):
        jobs.stream_dedup_messages(
            spark, write_tables(tmp_path, messages=[{"id": 2}]), store
        )


def test_stream_to_database_preserves_unrelated_rows(spark, tmp_path):
    def make_listing(line_no, seller_id, status):
        return make_extract_line(
            line_no,
            "marketplace_items",
            id=seller_id,
            seller_id=seller_id,
            status=status,
        )

    jdbc_url = create_embedded_database(spark)
    feed_dir = tmp_path / "feed"
    database = open_store(spark, jdbc_url)
    unrelated_df = create_df(
        spark, ANALYTIC_TABLES["top_sellers"].ddl, [{"seller_id": 99}]
    )
    database.publish([report_upsert("top_sellers", unrelated_df)])
    batches = [
        [
            make_extract_line(0, "chats", id=5, name="old"),
            *(make_listing(n, n, "sold") for n in range(1, 12)),
        ],
        [
            make_extract_line(20, "chats", id=5, name="néw 🙂 "),
            make_listing(21, 3, "active"),
        ],
    ]
    chats = []
    for batch_id, rows in enumerate(batches):
        write_rows(feed_dir / f"{batch_id}.parquet", "extract_lines", rows)
        jobs.stream_etl_to_database(spark, str(tmp_path), jdbc_url, str(feed_dir))
        chats += collect_sorted_tuples(
            database.read("chat_statistics"), "chat_name", "updated_at"
        )
    assert chats == [("old", chats[0][1]), ("néw 🙂 ", chats[0][1])]
    top_seller_ids = [
        seller_id
        for (seller_id,) in collect_sorted_tuples(
            database.read("top_sellers"), "seller_id"
        )
    ]
    assert top_seller_ids == [1, 2, *range(4, 12), 99]
    assert collect_sorted_tuples(database.read("etl_runs"), "id", "status") == [
        (1, "success"),
        (2, "success"),
    ]
    assert collect_sorted_tuples(
        database.read("stream_progress"), "batch_id", "n_rows"
    ) == [(0, 12), (1, 2)]


def test_new_checkpoint_resets_output_table(spark, tmp_path):
    write_rows(tmp_path / "feed" / "0.parquet", "messages", [{"id": 1}, {"id": 2}])
    chats_df = open_tables(spark, write_tables(tmp_path, chats=[{"id": 1}])).chats
    store = FolderStore(spark, str(tmp_path / "store"))
    for checkpoint in ("lost", "new"):
        stream_df = read_feed(spark, str(tmp_path / "feed"), MESSAGES)
        sink = Sink(store, str(tmp_path / checkpoint))
        messages.track_chat_statistics(stream_df, chats_df, sink).awaitTermination()
    assert collect_sorted_tuples(
        store.read("chat_statistics"), "total_messages", "unique_senders"
    ) == [(2, 1)]


def test_stream_ingests_late_file_with_old_modification_time(spark, tmp_path, store):
    feed_dir = tmp_path / "feed"
    write_rows(feed_dir / "fresh.parquet", "messages", [{"id": 1}])
    jobs.stream_dedup_messages(spark, str(tmp_path), store, str(feed_dir))
    write_rows(feed_dir / "restored.parquet", "messages", [{"id": 2}])
    os.utime(feed_dir / "restored.parquet", (0, 0))
    deduped_df = jobs.stream_dedup_messages(spark, str(tmp_path), store, str(feed_dir))
    assert collect_sorted_tuples(deduped_df, "id") == [(1,), (2,)]


def test_backfill_is_idempotent(spark, messy_dir, tmp_path):
    first_run_rows = collect_dicts(
        jobs.stream_dedup_messages(spark, messy_dir, str(tmp_path))
    )
    assert_same_rows(
        jobs.stream_dedup_messages(spark, messy_dir, str(tmp_path)), first_run_rows
    )


def test_rejected_listing_updates_are_quarantined(spark, messy_dir, tmp_path):
    listings = collect_dicts(
        jobs.stream_listing_updates(spark, messy_dir, str(tmp_path))
    )
    rejected_count = FolderStore(spark, str(tmp_path)).read("refused_requests").count()
    update_requests = [
        row
        for row in read_rows(messy_dir, "api_requests")
        if row["kind"] == "update_listing"
    ]
    assert (
        0
        < rejected_count
        == len(update_requests) - sum(row["updates_applied"] for row in listings)
    )


def test_running_stream_updates_database_after_each_batch(spark, tmp_path):
    store = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    (tmp_path / "feed").mkdir()
    stream_df = read_feed(spark, str(tmp_path / "feed"), MESSAGES)
    query = messages.track_hours_and_types(
        stream_df, Sink(store, str(tmp_path / "state"), "1 second")
    )
    try:
        for total in (1, 2):
            write_rows(
                tmp_path / "draft", "messages", [{"id": key} for key in range(total)]
            )
            (tmp_path / "draft").rename(tmp_path / "feed" / f"{total}.parquet")
            deadline = time.monotonic() + 60
            while (
                store.mark(f"batch:{query.id}") != total - 1
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert collect_sorted_tuples(
                store.read("message_type_summary"), "total_count"
            ) == [(total,)]
    finally:
        query.stop()


def test_approx_distinct_senders_per_chat_are_within_tolerance(spark, large_dir):
    exact_rows = run_sql(
        large_dir,
        """SELECT chat_id, count(DISTINCT sender_id) AS senders, max(sent_at) AS latest
        FROM messages WHERE NOT is_deleted GROUP BY chat_id ORDER BY chat_id""",
    )
    estimates = collect_sorted_tuples(jobs.stream_approx_chat_senders(spark, large_dir))
    assert estimates == [
        (row["chat_id"], pytest.approx(row["senders"], rel=0.05, abs=1), row["latest"])
        for row in exact_rows
    ]
