"""Tests for reading source tables from a database and raw JSON files, using synthetic data."""

from __future__ import annotations

import uuid

import pytest

from chatbazaar.analytics import queries
from chatbazaar.plans import browse, ingest
from chatbazaar.schemas import OPERATIONAL_TABLES
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Replace, open_store
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def test_reports_match_for_jdbc_and_file_sources(spark, tiny_dir):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    tables = open_tables(spark, tiny_dir)
    writes = [
        Replace(name, tables.read(table)) for name, table in OPERATIONAL_TABLES.items()
    ]
    open_store(spark, jdbc_url).publish(writes)
    for report in (queries.user_statistics, queries.seller_statistics):
        assert_same_rows(report(spark, jdbc_url), report(spark, tiny_dir))


def test_read_raises_for_invalid_page_filename(spark, tmp_path):
    (tmp_path / "api_pages.json").mkdir()
    (tmp_path / "api_pages.json" / "users.json").write_text('{"items": []}')
    with pytest.raises(Exception, match="not the name of a page file"):
        collect_sorted_tuples(open_tables(spark, str(tmp_path)).api_pages)


def test_resource_name_supports_unicode_escapes(spark, tmp_path):
    lines = [{"line_no": 1, "line": '{"resource": "us\\u0065rs", "data": {"id": 7}}'}]
    users_df = ingest.ndjson_latest_users(
        spark, write_tables(tmp_path, extract_lines=lines)
    )
    assert collect_sorted_tuples(users_df, "id") == [(7,)]


def test_operational_tables_are_queryable_with_sql(spark, tmp_path):
    data_dir = write_tables(tmp_path, users=[{"id": 1}, {"id": 2}], chats=[{"id": 1}])
    sql = "SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM chats) AS chats"
    assert collect_sorted_tuples(browse.query_tables(spark, data_dir, sql)) == [(2, 1)]
