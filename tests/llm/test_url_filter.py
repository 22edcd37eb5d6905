"""Test URL classification on known cases and digest lookups with forced hash collisions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatbazaar.llm.digest_index import look_up, publish_index, search_shards
from chatbazaar.llm.url_filter import MAX_INDEX_BYTES, classify_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("Shop.test", "/en/", "allow"),
    ("a.b.example", "/", "allow"),
    ("b.example", "/xy", "block"),
    ("whole.example", None, "block"),
    ("both.example", "/", "allow"),
    *[("both.example", "/", "block")] * 2,
    (None, "/", "block"),
    ("", "", "block"),
    ("example", "x", "block"),
    ("example", "/", "maybe"),
]
LONG_PATH = "/" + "x" * 99_999
CASES = [
    (
        "https://WWW.Shop.TEST/en/é?q=/de/",
        "www.shop.test",
        "/en/é",
        "shop.test/en/",
        "allow",
    ),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
    ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
    ("http://shop.test#/en/", "shop.test", "", None, "allow"),
    ("http://contest/", "contest", "/", None, "allow"),
    ("http://a.b.example/xyz", "a.b.example", "/xyz", "a.b.example/", "allow"),
    (
        "ftp://É.whole.example?u=http://test/",
        "É.whole.example",
        "",
        "whole.example",
        "block",
    ),
    (
        f"://both.example{LONG_PATH}",
        "both.example",
        LONG_PATH,
        "both.example/",
        "block",
    ),
    ("http://example/x", "example", "/x", None, "allow"),
    *[
        (url, "", "", None, "allow")
        for url in (None, None, "", "shop.test/en/", "http://")
    ],
]


@pytest.mark.parametrize("max_index_bytes", [0, MAX_INDEX_BYTES])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    pages_df = create_df(
        spark, "id int, url string", [(n, case[0]) for n, case in enumerate(CASES)]
    )
    rules_df = with_conflicting_columns(create_df(spark, RULES_SCHEMA, RULES))
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host"),
        rules_df,
        max_index_bytes=max_index_bytes,
    )
    actual = collect_sorted_tuples(
        classified_df, "id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == CASES


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = create_df(spark, "url string", [("http://a.test/",)])
    classified_df = classify_urls(
        pages_df, create_df(spark, RULES_SCHEMA, []), default="block"
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, "block")]


def test_sharded_index_returns_values_only_for_indexed_keys(spark):
    entries_df = spark.range(0, 6_000, 2).selectExpr("string(id)", "string(-id)")
    index = publish_index(entries_df, size=300, shard_bytes=100)
    result_df = spark.range(6_000).select(
        "id", look_up(index, F.expr("array(string(id))"))
    )
    assert len(index) == 3
    assert collect_sorted_tuples(result_df) == [
        (n, [None if n % 2 else str(-n)]) for n in range(6_000)
    ]


def test_resolves_digest_collisions_by_key():
    shard = pa.record_batch(
        {"digest": [-5, 7, 7, 7], "key": list("abcd"), "value": list("ABCD")}
    )
    values = search_shards(
        [shard], pa.array(list("dxbaaz")), np.array([7, 7, 7, -5, 7, 9])
    )
    assert values.to_pylist() == ["D", None, "B", "A", None, None]
