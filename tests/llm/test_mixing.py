"""Test source mixing against targets computed by hand or by iterative budget redistribution."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatbazaar.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    plan_mix,
    sample_mix,
)
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import collect_dicts, create_df, collect_sorted_tuples


def reference_targets(sizes, weights, budget):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while len(targets) < len(sizes):
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - targets
        )
        allocations = {
            source: budget_per_weight * weights[source]
            for source in sizes.keys() - targets
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        targets |= capped_targets or allocations
        remaining_budget -= sum(capped_targets.values())
    return targets


def test_samples_meet_targets_and_are_nested_across_budgets(spark):
    rng = random.Random(0)
    budgets = [0.2, 0.9, 1.5, 3.0]
    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    # Skew the data toward one source so that its boundary bucket must be subdivided.
    sources = rng.choices(list(weights), [1, 60, 5, 2, 3], k=20_000)
    docs = create_documents_df(
        spark, [(n, None, None, s, rng.randint(0, 9)) for n, s in enumerate(sources)]
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), budgets, size=F.col("n_chars")
    )

    previous_copies = Counter()
    for budget in budgets:
        rows, sizes, sampled_sizes = (
            collect_dicts(count_copies(docs, plan, budget)),
            Counter(),
            Counter(),
        )
        for row in rows:
            sizes[row["source"]] += row["n_chars"]
            sampled_sizes[row["source"]] += row["n_chars"] * row["copies"]
        targets = reference_targets(sizes, weights, budget)
        assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
        assert all(
            abs(sampled_sizes[source] - targets[source]) <= 5 for source in weights
        )
        assert all(previous_copies[row["doc_id"]] <= row["copies"] <= 2 for row in rows)
        previous_copies = {row["doc_id"]: row["copies"] for row in rows}


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *[(1, "two words", None, "a")] * 2,
        (None, "w " * 99_996, None, "a"),
        (2, None, None, "a"),
        (3, "", None, "wordless"),
        (4, "left out", None, "unweighted"),
        (5, "left out", None, "negative"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "copies", "target"
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("wordless", 5.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        docs, create_df(spark, "source string, weight double", weight_rows), [5]
    )
    assert collect_sorted_tuples(plan, "source", "source_size", "target", "passes") == [
        ("a", 100_000, 200_000, 2),
        ("negative", 2, 0, 0),
        ("unweighted", 2, 0, 0),
        ("wordless", 0, 0, 0),
    ]
    mixed_df = sample_mix(docs, plan, 5)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "copies")) == {
        (1, "mine"): 4,
        (2, "mine"): 2,
        (None, "mine"): 2,
    }


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs = create_documents_df(
        spark, [(None, f"text {n}", None, "a") for n in range(100)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), [1.3])
    copies = Counter(collect_sorted_tuples(sample_mix(docs, plan, 1.3), "text"))
    assert Counter(copies.values()) == {1: 70, 2: 30}
