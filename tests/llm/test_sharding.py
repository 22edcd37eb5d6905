"""Test histogram sort sharding against an in-memory sort with cumulative byte counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatbazaar.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def assert_contiguous_slots(assignments):
    for shard in {row[0] for row in assignments}:
        slots = [row[1] for row in assignments if row[0] == shard]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [2, 7])
def test_zero_tolerance_splits_at_nearest_row_boundary(spark, shards):
    rng = random.Random(shards)
    docs_df = create_documents_df(
        spark, [(n, "é" * rng.randrange(200)) for n in range(3_000)]
    )
    # Skew the sort key: a third of the rows share one value; the rest cluster at the range's ends.
    sort_key = F.expr(
        f"CASE doc_id % 3 WHEN 0 THEN 5 WHEN 1 THEN {2**63 - 1} - doc_id ELSE -doc_id END"
    )
    sharded_df = assign_shards(
        docs_df.withColumn("key", sort_key), shards, order_by=sort_key, tolerance=0
    )
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot", "key", "text")

    assert_contiguous_slots(assignments)
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    offsets = [0, *accumulate(len(row[3].encode()) + 8 for row in assignments)]
    for shard in range(1, shards):
        boundary, target = (
            offsets[sum(row[0] < shard for row in assignments)],
            offsets[-1] * shard // shards,
        )
        assert abs(boundary - target) == min(abs(offset - target) for offset in offsets)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "x" * 2_000_000),
        *[(7, "again")] * 20,
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows), "shard", "slot"), 4
    )
    actual = collect_dicts(sharded_df)
    assert len(actual) == len(rows)
    assert_contiguous_slots(sorted((row["shard"], row["slot"]) for row in actual))
    assert len({row["shard"] for row in actual if row["doc_id"] == 7}) == 1
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


def test_shuffles_once_and_writes_files_in_slot_order(spark, work_dir):
    sharded_df = assign_shards(
        create_documents_df(spark, [(n, "same text") for n in range(400)]), 2
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("passthrough")
        == 1
    )
    write_shards(sharded_df, str(work_dir))
    for shard in range(2):
        files = sorted((work_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(200))


def test_distributes_skewed_and_null_ids_across_all_shards(spark):
    rows = [
        *((n, "x" * (n % 40)) for n in range(1_000)),
        *((None, "y" * (n % 40)) for n in range(1_000)),
        *[(7, "the same row again")] * 1_000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "position", "total", "at"
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id", "text")
    shard_sizes = Counter()
    for shard, _, _, text in assignments:
        shard_sizes[shard] += len(text) + 8

    assert_contiguous_slots(assignments)
    assert Counter(row[2:] for row in assignments) == Counter(rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 48 for shard in range(8)
    )
    for doc_id in (None, 7):
        assert {row[0] for row in assignments if row[2] == doc_id} == set(range(8))
    reordered_df = assign_shards(create_documents_df(spark, rows[::-1]), 8)
    assert (
        collect_sorted_tuples(reordered_df, "shard", "slot", "doc_id", "text")
        == assignments
    )
