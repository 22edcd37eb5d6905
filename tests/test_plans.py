"""Test batch job outputs, failure handling and recovery. All test data is synthetic."""

from __future__ import annotations

import json
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.plans import (
    backfill,
    documents,
    export,
    extract,
    ingest,
    insights,
)
from chatbazaar.plans.load import Load
from chatbazaar.schemas import ANALYTIC_TABLES, MAIN_RESOURCES, RESOURCES
from chatbazaar.session import overridden
from chatbazaar.sources.lines import line_records, parse_lines, read_line_files
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import open_store
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    make_extract_line,
    page,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

USERS_PAGE = page(
    1, "users", [{"id": 1, "username": "ana"}, {"id": 2, "username": "bob"}]
)
FAILED_PAGE = {"fetch_id": 9, "resource": "chats", "http_status": 503, "body": ""}


def read_analytic_tables(spark, location):
    """Read the analytic tables, dropping run-specific columns."""
    output_store = open_store(spark, location)
    return {
        name: collect_sorted_tuples(
            output_store.read(name).drop("updated_at", "run_id", "id")
        )
        for name in ANALYTIC_TABLES
    }


def read_run_statuses(spark, location):
    return [
        row[1]
        for row in collect_sorted_tuples(
            open_store(spark, location).read("etl_runs"), "id", "status"
        )
    ]


def read_output_lines(output_dir):
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text().split("\n")[:-1]
    ]


def test_insights_refresh_removes_stale_rows(spark, tmp_path, store):
    for name, sent_at, message_type in (
        ("gone", "2024-01-01T05:00", "image"),
        ("new", "2024-02-02", "text"),
    ):
        key = len(name)
        data_dir = write_tables(
            tmp_path / name,
            users=[
                {"id": n, "username": f"u{n}", "is_active": n == key} for n in (3, 4)
            ],
            chats=[{"id": key, "name": name}],
            messages=[
                dict(
                    id=key,
                    sender_id=key,
                    chat_id=key,
                    sent_at=sent_at,
                    message_type=message_type,
                )
            ],
        )
        refreshed_df = insights.insights_refresh(spark, data_dir, store)
    assert collect_sorted_tuples(refreshed_df, "label") == [
        ("00",),
        ("2024-02-02",),
        ("new",),
        ("text",),
        ("u3",),
    ]


def test_second_load_stages_only_changed_rows(spark):
    database = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    table = ANALYTIC_TABLES["hourly_message_stats"]
    staged = []
    for rows in ([(1, 5), (2, 5)], [(1, 5), (2, 6), (3, 1)]):
        load = Load(database)
        write = load.merge(
            table, create_df(spark, "hour int, total_messages bigint", rows)
        )
        staged.append((load.started_at, collect_sorted_tuples(write.rows, "hour")))
        load.commit([write])
    (first_started_at, _), (second_started_at, staged_hours) = staged
    assert staged_hours == [(2,), (3,)]
    assert collect_sorted_tuples(database.read(table.name)) == [
        (1, 5, first_started_at),
        (2, 6, first_started_at),
        (3, 1, second_started_at),
    ]


def test_extract_preserves_numeric_precision(spark, tmp_path, work_dir):
    numbers = "12345678901234567.89, 1e400, 1.00499999999999999999, -0.0"
    body = f'{{"items": [{{"id": 1,\n "n\\"7": [{numbers}], "s": "1.50\\\\"}}, 2.50, [1.10], "3"]}}'
    data_dir = write_tables(
        tmp_path, api_pages=[{"fetch_id": 1, "resource": "users", "body": body}]
    )
    extract.extract_pages_to_ndjson(spark, data_dir, str(work_dir), "7")
    lines = read_output_lines(work_dir / "run-7" / "lines")
    parse_lossless = partial(json.loads, parse_float=lambda digits: ("number", digits))
    assert [parse_lossless(line)["data"] for line in lines] == parse_lossless(body)[
        "items"
    ]


def test_large_valid_lines_are_not_flagged_as_malformed(spark, tmp_path):
    long_number_line = make_extract_line(
        0, "users", id=1, n=10**1_200, username="%s"
    )["line"]
    lines = [
        long_number_line % ("9" * 500),
        long_number_line[:-1],
        make_extract_line(0, "users", bio="x" * 60_000)["line"][:-1],
    ]
    numbered_lines = [{"line_no": n, "line": line} for n, line in enumerate(lines)]
    parsed_df = parse_lines(
        create_df(spark, "line_no bigint, line string", numbered_lines), ["username"]
    )
    assert collect_sorted_tuples(
        parsed_df.selectExpr("line_no", "reason", "string(data.username)")
    ) == [
        (0, None, "9" * 500),
        (1, "malformed", None),
        (2, "malformed", None),
    ]
    oversized_line = make_extract_line(1, "messages", id=1, content="x" * 21_000_000)
    with pytest.raises(Exception, match="size limits"):
        collect_sorted_tuples(
            ingest.ndjson_quarantine(
                spark, write_tables(tmp_path, extract_lines=[oversized_line])
            )
        )


def test_detail_documents_are_split_into_parts_and_overwritten_on_rerun(
    spark, tmp_path, work_dir
):
    documents.export_detail_documents(
        spark, write_tables(tmp_path, chats=[{"id": 9}]), str(work_dir)
    )
    data_dir = write_tables(
        tmp_path,
        users=[{"id": n} for n in range(501)],
        chats=[{"id": 1, "name": ""}],
        chat_members=[{"chat_id": 1, "user_id": n} for n in range(-5, 501)],
        marketplace_items=[{"id": 1, "price": "2.50", "image_urls": '["a"]'}],
    )
    documents.export_detail_documents(spark, data_dir, str(work_dir))
    read_documents = partial(documents.read_detail_documents, spark, str(work_dir))
    assert collect_sorted_tuples(
        read_documents("chats"), "part", "name", "members.id"
    ) == [(part + 1, "", list(range(501))[250 * part :][:250]) for part in range(3)]
    listings = collect_sorted_tuples(
        read_documents("marketplace_items"), "price", "image_urls", "message"
    )
    assert listings == [(2.5, ["a"], None)]


def test_extract_preserves_values_and_overwrites_output_on_rerun(
    spark, tmp_path, work_dir
):
    items = [
        {"id": 7.0, "z": 'é🙂"\n', "a": {"price": 12.5, "none": None}},
        "{}",
        None,
        [1],
    ]
    failed_page = {**FAILED_PAGE, "resource": "chat_messages"}
    data_dir = write_tables(
        tmp_path / "data", api_pages=[USERS_PAGE, page(2, "users", items), failed_page]
    )
    for _ in range(2):
        report_df = extract.extract_pages_to_ndjson(spark, data_dir, str(work_dir), "7")
    assert collect_sorted_tuples(report_df) == [
        ("chat_messages", 0, 1, 0, 0),
        ("users", 1, 0, 4, 0),
    ]
    assert read_output_lines(work_dir / "run-7" / "lines") == [
        json.dumps(
            {"resource": "users", "data": item},
            ensure_ascii=False,
            separators=(",", ":"),
        )
        for item in items
    ]


def test_bad_responses_are_quarantined_once(spark, tmp_path, store):
    truncated_page = {
        "fetch_id": 1,
        "resource": "marketplace_items",
        "body": '{"items": [{"id": 1}',
    }
    pages = [truncated_page, page(2, "marketplace_items", [{"id": 2}]), FAILED_PAGE]
    for _ in range(2):
        listings_df = extract.read_listing_pages(
            spark, write_tables(tmp_path, api_pages=pages), store
        )
    assert collect_sorted_tuples(listings_df, "id") == [(2,)]
    quarantined_df = open_store(spark, store).read("quarantined_responses")
    assert collect_sorted_tuples(quarantined_df, "fetch_id", "body") == [
        (1, truncated_page["body"])
    ]


@pytest.mark.alone
def test_lines_are_numbered_by_file_name_and_offset(spark, tmp_path):
    lines = [f"line {n}" for n in range(3_000)]
    (tmp_path / "a.ndjson").write_text("\n".join(lines[:500]))
    (tmp_path / "b.ndjson").write_text("\n".join(lines[500:]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert [
            line
            for _, line in collect_sorted_tuples(read_line_files(spark, str(tmp_path)))
        ] == lines


def test_repeated_empty_missing_or_failed_loads_leave_table_unchanged(spark, store):
    table = backfill.with_load_lineage(ANALYTIC_TABLES["hourly_message_stats"])
    stats_df = create_df(spark, "hour int, total_messages bigint", [(3, 5)])
    output_store = open_store(spark, store)
    initial_rows = collect_sorted_tuples(
        backfill.load_sequentially(output_store, table, [stats_df])
    )
    backfill.merge_with_lineage(output_store, table, stats_df, 1)
    backfill.merge_with_lineage(output_store, table, stats_df.limit(0), 2)
    with pytest.raises(ValidationError):
        backfill.merge_with_lineage(output_store, table, None, 3)
    with pytest.raises(Exception, match="stopped"):
        backfill.merge_with_lineage(
            output_store, table, stats_df.filter("raise_error('stopped') IS NULL"), 4
        )
    assert (
        collect_sorted_tuples(open_store(spark, store).read(table.name)) == initial_rows
    )
    assert read_run_statuses(spark, store) == ["success"] * 3 + ["failed"] * 2


def test_failed_run_does_not_append_totals_to_history(spark, tiny_dir, store):
    listings_df = open_tables(spark, tiny_dir).listings
    failing_df = listings_df.withColumn(
        "status", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        backfill.record_marketplace_totals(open_store(spark, store), failing_df, "1")
    backfill.record_marketplace_totals(open_store(spark, store), listings_df, "1")
    assert read_run_statuses(spark, store) == ["failed", "success"]
    assert open_store(spark, store).read("marketplace_statistics").count() == 1


def test_accepted_and_rejected_lines_reconcile_with_input(spark, messy_dir, store):
    ingest.ndjson_quarantine(spark, messy_dir, store)
    output_store = open_store(spark, store)
    stored_line_numbers = [
        line_no
        for name in output_store.tables()
        for (line_no,) in collect_sorted_tuples(output_store.read(name), "line_no")
    ]
    assert sorted(stored_line_numbers) == sorted(
        row["line_no"] for row in read_rows(messy_dir, "extract_lines")
    )
    for name, table in RESOURCES.items():
        assert output_store.read(name).dtypes[1:] == list(table.columns.items())


def test_typed_messages_are_partitioned_by_utc_date(spark, tmp_path):
    lines = [
        make_extract_line(1, "messages", id=1, sent_at="2024-01-01T23:00:00-05:00"),
        make_extract_line(2, "messages", id=2),
    ]
    output_dir = tmp_path / "messages"
    ingest.ndjson_typed_messages(
        spark, write_tables(tmp_path, extract_lines=lines), str(output_dir)
    )
    partition_values = sorted(
        path.name.removeprefix("sent_date=") for path in output_dir.glob("sent_date=*")
    )
    assert partition_values == ["2024-01-02", "__HIVE_DEFAULT_PARTITION__"]


def test_exported_resources_round_trip_with_all_columns(
    spark, cluster_like, messy_dir, tmp_path
):
    output_dir = tmp_path / "lines"
    export.export_resources_ndjson(spark, messy_dir, str(output_dir))
    for name, source_df in export.api_records(open_tables(spark, messy_dir)).items():
        columns = list(MAIN_RESOURCES[name].columns)
        reloaded_df = line_records(
            read_line_files(spark, str(output_dir)), [name], columns
        )
        assert_same_rows(reloaded_df.select(columns), source_df.select(columns))
    records = [json.loads(line)["data"] for line in read_output_lines(output_dir)]
    assert {type(record["price"]) for record in records if "price" in record} == {float}


def test_exported_pages_contain_complete_messages_in_order(
    spark, cluster_like, messy_dir, tmp_path
):
    export.export_message_pages(spark, messy_dir, str(tmp_path / "pages"), page_size=7)
    pages = sorted(
        map(json.loads, read_output_lines(tmp_path / "pages")), key=lambda p: p["page"]
    )
    messages_df = open_tables(spark, messy_dir).visible_messages
    expected = collect_dicts(messages_df.orderBy(F.desc_nulls_first("sent_at"), "id"))
    exported = [item for document in pages for item in document["items"]]
    assert [(m["id"], m["content"], list(m)) for m in exported] == [
        (m["id"], m["content"], list(m)) for m in expected
    ]
    assert [document["has_next"] for document in pages] == [True] * (len(pages) - 1) + [
        False
    ]


def test_export_does_not_overwrite_existing_path(spark, tiny_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export.newest_chats_messages(spark, tiny_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_only_the_newest_chats_are_exported(spark, tmp_path):
    chats = [
        {"id": 1, "created_at": "2024-01-01"},
        {"id": 2, "created_at": "2024-01-02"},
        {"id": 3},
    ]
    messages = [{"id": 10, "chat_id": 1}, {"id": 20, "chat_id": 2}]
    data_dir = write_tables(tmp_path, chats=chats, messages=messages)
    exported_df = export.newest_chats_messages(
        spark, data_dir, str(tmp_path / "out"), n=2
    )
    assert collect_sorted_tuples(exported_df, "message_id", "chat_position") == [
        (20, 2)
    ]
    (record,) = map(json.loads, read_output_lines(tmp_path / "out"))
    assert (record["resource"], record["data"]["id"]) == ("chat_messages", 20)


def test_detail_documents_are_compressed_without_loss(spark, cluster_like, tmp_path):
    user = {"id": 1, "bio": "é🙂" * 50, "last_seen": "2024-03-04T05:06:07.000008"}
    messages = [{"id": n} for n in (*range(1_000), 7, 7)]
    data_dir = write_tables(tmp_path / "data", users=[user], messages=messages)
    exported_df = documents.export_detail_documents(
        spark, data_dir, str(tmp_path / "out")
    )
    (sender,) = read_rows(data_dir, "users")
    assert collect_sorted_tuples(exported_df, "id", "sender") == [
        (n, sender) for n in range(1_000)
    ]
    assert (
        0
        < sum(part.stat().st_size for part in tmp_path.glob("out/*/messages/part-*"))
        < 50_000
    )


def test_duplicate_users_and_memberships_count_toward_part_size(
    spark, cluster_like, tmp_path
):
    users = [*({"id": n} for n in range(250)), {"id": 3}, {"id": 4, "bio": "another"}]
    memberships = [{"chat_id": 1, "user_id": n} for n in (*range(250), 5, None)]
    chats = [{"id": 1}, {"id": 2}, {"id": None}]
    data_dir = write_tables(
        tmp_path / "data", users=users, chats=chats, chat_members=memberships
    )
    exported_df = documents.export_detail_documents(
        spark, data_dir, str(tmp_path / "out")
    )
    member_ids = sorted([*range(250), 3, 4, 5])
    assert collect_sorted_tuples(
        exported_df.selectExpr("id", "part", "members.id AS member_ids")
    ) == [
        (None, 1, []),
        (1, 1, member_ids[:250]),
        (1, 2, member_ids[250:]),
        (2, 1, []),
    ]
