"""Compare the generic operators with brute-force results on skewed data with one hot key."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from chatbazaar.operators import joins, keyed, ordering, paging
from chatbazaar.operators.components import connected_components
from chatbazaar.operators.sampling import uniform_sample
from chatbazaar.operators.sieve import bloom_filter_predicate
from chatbazaar.session import overridden
from tests.support import parse_utc, collect_dicts, create_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return skewed (key, id, value) rows as a DataFrame and as per-key lists sorted by id."""
    rng = random.Random(0)
    rows = [
        (rng.choice([1] * 8 + [None, 0, 2, n]), n, n % 7 or None) for n in range(400)
    ]
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    groups = [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]
    rng.shuffle(rows)
    return create_df(spark, "key bigint, id bigint, value bigint", rows), groups


@pytest.fixture
def many_slices(spark, cluster_like):
    with overridden(spark, {"spark.sql.shuffle.partitions": "9"}):
        yield


def test_row_numbers_continue_across_partitions(skewed, many_slices):
    df, groups = skewed
    expected = [
        (r[1], position, len(g))
        for g in groups
        for position, r in enumerate(g, start=1)
    ]
    per_key_df = ordering.with_row_numbers(df, ["id"], ["key"])
    assert collect_sorted_tuples(per_key_df, "id", "position", "total") == sorted(
        expected
    )
    global_df = ordering.with_row_numbers(df, [F.desc("id")])
    assert collect_sorted_tuples(global_df, "id", "position", "total") == [
        (n, 400 - n, 400) for n in range(400)
    ]


def test_row_numbering_balances_hot_key_across_partitions(skewed, many_slices):
    df, _ = skewed
    numbered_df = ordering.with_row_numbers(df, ["id"], ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_tuples(numbered_df, "task", "position")
    )
    assert (
        len(partition_sizes) == 9
        and max(partition_sizes.values()) < 1.5 * partition_sizes.total() / 9
    )


def test_running_sums_continue_across_partitions(skewed, many_slices):
    df, groups = skewed
    sums_df = ordering.running_sum(
        df, ["key"], ["id"], F.coalesce("value", F.lit(0)), "so_far"
    )
    expected = [
        (r[1], s) for g in groups for r, s in zip(g, accumulate(r[2] or 0 for r in g))
    ]
    assert collect_sorted_tuples(sums_df, "id", "so_far") == sorted(expected)


@pytest.mark.parametrize("size", [7, 150])
def test_pages_spanning_multiple_partitions_are_complete(skewed, many_slices, size):
    df, groups = skewed
    expected = {
        (group[0][0], start // size + 1, len(group)): [
            r[1] for r in group[start : start + size]
        ]
        for group in groups
        for start in range(0, len(group), size)
    }
    pages = collect_sorted_tuples(paging.build_pages(df, "id", ["id"], size, ["key"]))
    assert (
        len(pages) == len(expected)
        and {page[:3]: page[3] for page in pages} == expected
    )


def test_previous_rows_are_found_across_partitions(skewed, many_slices):
    df, groups = skewed
    lagged_df = ordering.with_previous(df, ["key"], ["id"], ["id", "value"])
    expected = {
        row[1]: previous and {"id": previous[1], "value": previous[2]}
        for group in groups
        for previous, row in zip([None, *group], group)
    }
    assert dict(collect_sorted_tuples(lagged_df, "id", "previous")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, cluster_like, how):
    skewed_key_expr = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(20_000).selectExpr(skewed_key_expr, "id")
    lookup_df = spark.range(10_000).selectExpr("id AS key", "id * 2 AS value")
    salted_df = joins.lookup_join(df, lookup_df, "key", spread_by="id", how=how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_lookups_distribute_hot_key_across_partitions(spark, many_slices):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 1, id) AS key", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id AS value")

    def get_hot_key_partitions(joined_df):
        partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
        return {
            row["task"] for row in collect_dicts(partition_ids_df) if row["key"] == 1
        }

    assert len(get_hot_key_partitions(df.join(lookup_df, "key"))) == 1
    assert (
        len(
            get_hot_key_partitions(
                joins.lookup_join(df, lookup_df, "key", spread_by="id")
            )
        )
        > 3
    )
    with joins.repeated_lookups(df, "key", spread_by="id") as join:
        assert len(get_hot_key_partitions(join(lookup_df))) > 3
        assert join(lookup_df).count() == 30_000


def test_identical_rows_are_salted_by_input_partition(spark, many_slices):
    duplicates_df = spark.range(0, 30_000, 1, 6).selectExpr("id DIV 30000 AS key")
    lookup_df = spark.range(1, 100).selectExpr("id AS key")
    unmatched_df = joins.lookup_join(
        duplicates_df, lookup_df, "key", spread_by=(), how="left_anti"
    )
    partition_ids = collect_sorted_tuples(unmatched_df.select(F.spark_partition_id()))
    assert len(partition_ids) == 30_000 and len(set(partition_ids)) >= 3


def test_filter_by_ids_accepts_list_or_dataframe(spark):
    df = spark.range(10)
    assert collect_sorted_tuples(keyed.filter_by_ids(df, [0, 3, 3, 99])) == [(0,), (3,)]
    assert collect_sorted_tuples(
        keyed.filter_by_ids(df, spark.range(8, 20).toDF("wanted"))
    ) == [(8,), (9,)]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "id int, version int, name string",
        [(1, 2, None), (1, 1, "old"), (2, 0, "b")],
    )
    latest_df = keyed.latest_per_key(
        df, ["id"], ["version"], F.count("*").alias("copies")
    )
    assert collect_sorted_tuples(latest_df) == [(1, 2, None, 2), (2, 0, "b", 1)]


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    ddl = "id int, value string, born int"
    current_df = create_df(spark, ddl, [(1, "kept", 1), (2, "old", 1)])
    incoming_df = create_df(spark, ddl, [(2, None, 2), (3, "new", 2)])
    merged_df = keyed.upsert(current_df, incoming_df, ["id"], insert_only=["born"])
    assert collect_sorted_tuples(merged_df) == [
        (1, "kept", 1),
        (2, None, 1),
        (3, "new", 2),
    ]
    assert collect_sorted_tuples(
        keyed.upsert(merged_df, incoming_df, ["id"], insert_only=["born"])
    ) == collect_sorted_tuples(merged_df)


def test_get_page_returns_pagination_metadata(spark):
    fields = ("id", "has_next", "next_page", "prev_page")
    df = spark.range(5)
    for include_total in (True, False):
        pages = [
            paging.get_page(df, ["id"], page, 2, include_total) for page in (1, 2, 3, 4)
        ]
        assert [collect_sorted_tuples(page, *fields) for page in pages] == [
            [(0, True, 2, None), (1, True, 2, None)],
            [(2, True, 3, 1), (3, True, 3, 1)],
            [(4, False, None, 2)],
            [],
        ]
        assert ("total" in pages[0].columns) == include_total
    assert collect_sorted_tuples(
        paging.get_page(df, ["id"], 3, 2), "total", "total_pages"
    ) == [(5, 3)]


def test_deep_page_has_same_schema_as_first_page(spark, many_slices):
    df = spark.range(5_001)
    deep_page_df, first_page_df = (
        paging.get_page(df, ["id"], page, 250) for page in (21, 1)
    )
    assert deep_page_df.dtypes == first_page_df.dtypes
    assert collect_sorted_tuples(deep_page_df) == [
        (5_001, 5_000, 5_001, 21, False, None, 20)
    ]


@pytest.mark.parametrize(("page", "page_size"), [(0, 50), (1, 0), (1, 251)])
def test_invalid_page_arguments_are_rejected(spark, page, page_size):
    with pytest.raises(ValueError, match="page"):
        paging.get_page(spark.range(1), ["id"], page, page_size)


def test_keyset_pagination_handles_ties_and_nulls(spark):
    early = parse_utc("2024-01-01")
    late = parse_utc("2024-01-02")
    sorted_rows = [
        (4, None),
        (6, None),
        (1, late),
        (2, late),
        (5, late),
        (0, early),
        (3, early),
    ]
    df = create_df(spark, "id bigint, created_at timestamp", sorted_rows)
    for index, (last_id, last_time) in enumerate(sorted_rows):
        next_page = collect_sorted_tuples(
            paging.get_page_after(df, last_time, last_id, page_size=2)
        )
        assert [row[1:] for row in next_page] == sorted_rows[index + 1 : index + 3]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    sample = collect_sorted_tuples(uniform_sample(df, "id", 2_000))
    assert len(set(sample)) == 2_000
    assert sum(key < 50_000 for (key,) in sample) == pytest.approx(1_000, abs=100)
    assert (
        collect_sorted_tuples(uniform_sample(df.orderBy(F.desc("id")), "id", 2_000))
        == sample
    )
    assert collect_sorted_tuples(uniform_sample(df, "id", 2_000, seed=1)) != sample
    for estimate in (0, 10**12):
        assert (
            collect_sorted_tuples(uniform_sample(df, "id", 2_000, estimate=estimate))
            == sample
        )
    assert uniform_sample(spark.range(5), "id", 2_000).count() == 5


def reference_rejected_claims(claims, initial_ownership):
    names_by_owner = dict(initial_ownership)
    rejected = []
    for step, owner, names in claims:
        if any(
            set(names) & set(other_names)
            for other_owner, other_names in names_by_owner.items()
            if other_owner != owner
        ):
            rejected.append((step,))
        else:
            names_by_owner[owner] = names
    return rejected


def make_rename_claims():
    rng = random.Random(3)
    name_choices = [["hot"]] * 4 + [[name] for name in "abcdefg"] + [[]]
    claims = [(step, rng.randrange(7), rng.choice(name_choices)) for step in range(300)]
    return claims, [(0, ["a"]), (1, ["a"]), (2, ["b"]), (9, ["c"])]


def make_chained_conflicts():
    """Build a chain of conflicting claims in which each outcome depends on all earlier ones."""
    return [
        (step, step, [f"u{step // 2}", f"e{(step + 1) // 2}"]) for step in range(2_001)
    ], []


def make_hot_key_conflicts():
    """Build claims in which every third one requests the same username.

    A rejected claim must not reserve its email address, which the next claim may also request.
    """
    names = [
        ["hot" if step % 3 == 0 else f"u{step}", f"e{step // 2}"] for step in range(600)
    ]
    return [
        (step, step, requested_names) for step, requested_names in enumerate(names)
    ], []


def make_independent_conflicts():
    """Build independent conflicts: each name is claimed before and after its owner releases it."""
    claim_pattern = [(1, "held"), (0, "other"), (1, "held")]
    requests = [
        (2 * pair + owner_offset, [f"{name} {pair}"])
        for owner_offset, name in claim_pattern
        for pair in range(30)
    ]
    claims = [(step, *request) for step, request in enumerate(requests)]
    return claims, [(2 * pair, [f"held {pair}"]) for pair in range(30)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_filter_predicate(spark.range(0, 100_000, 50), "id")
    )
    assert filtered_df.filter("id % 50 = 0").count() == 2_000
    assert filtered_df.count() < 2_500


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_long_path_star_and_isolated_nodes(
    spark, cluster_like, edges_per_task
):
    path = random.Random(1).sample(range(-1_000, 2_000), 3_000)
    star = [2**62 + n for n in range(500)]
    edges = [*zip(path, path[1:]), *((star[7], leaf) for leaf in star), (5_000, 5_000)]
    nodes_df = create_df(
        spark, "id bigint", [(node,) for node in [*path, *star, 5_000, 5_001]]
    )
    components_df = connected_components(
        nodes_df, create_df(spark, "x bigint, y bigint", edges), edges_per_task
    )
    assert collect_sorted_tuples(components_df) == [
        *((node, -1_000, 3_000) for node in sorted(path)),
        (5_000, 5_000, 1),
        (5_001, 5_001, 1),
        *((node, 2**62, 500) for node in star),
    ]
