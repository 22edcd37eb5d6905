"""Test reports against their SQL definitions and on empty tables, and the pipeline end to end."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from chatbazaar.cli import discover_commands
from chatbazaar.definitions import get_sql_definition
from chatbazaar.llm import queries
from chatbazaar.llm.corpus import TABLE_SCHEMAS, read_table
from chatbazaar.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_tuples

REPORTS = discover_commands([queries])
JVM_ONLY_REPORTS = {
    "shard_assignments",
    "quality_verdicts",
    "benchmark_overlap",
    "source_mix",
}


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if get_sql_definition(REPORTS[name])]
)
def test_reports_match_sql_definitions(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        result = connection.sql(get_sql_definition(REPORTS[name]))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(REPORTS[name](spark, small_dir), expected)


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_empty_reports(spark, tmp_path, name):
    report_df = REPORTS[name](spark, write_corpus(tmp_path))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert name not in JVM_ONLY_REPORTS or not ("Python" in plan or "Arrow" in plan)
    assert collect_sorted_tuples(report_df) == []


def test_each_pipeline_stage_removes_expected_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100), "en", ["a", "b", None][n % 3]) for n in range(30)
    ]
    benchmark_text = generate_text(99, 15)
    low_quality = [
        (n, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(40, 100).upper()], 100
        )
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, make_near_duplicate(clean[2][1], 0, 1)),
    ]
    contaminated = [
        (300, f"{generate_text(41, 40_000)} {benchmark_text.lower()}", "en"),
        (None, f"{benchmark_text} {generate_text(42, 90)}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean + low_quality + duplicates + contaminated,
        benchmark=[(1, benchmark_text)],
    )

    docs_df, stage_id_counts = (
        with_conflicting_columns(read_table(spark, data_dir, "documents")),
        [],
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
        )

    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert stage_id_counts[:3] == [Counter(row[0] for row in rows) for rows in expected]
    assert (
        stage_id_counts[3] == stage_id_counts[4]
        and max(stage_id_counts[3].values()) == 2
    )
    # Source 'a' targets 22.5 of the 45-document budget but is capped at 2 x 10; the rest splits 1:2.
    assert Counter(collect_sorted_tuples(docs_df, "source")) == {
        ("a",): 20,
        ("b",): 8,
        (None,): 17,
    }
    assert len(set(collect_sorted_tuples(docs_df, "shard", "slot"))) == 45


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert sharded_df.isEmpty()


def test_repeat_threshold_uses_bytes_and_n_bytes_is_original_size(spark, tmp_path):
    # Synthetic passages of 80 words each; the repeated spans are 399 and 400 bytes long.
    short_passage, long_passage = (
        " ".join(f"{letter}{n:03}" for n in range(80)) for letter in "ab"
    )
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"({long_passage}.)",
        f"[{long_passage}.]",
    ]
    report_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert (
        collect_sorted_tuples(report_df, "n_bytes", "n_removed")
        == [(401, 0)] * 2 + [(402, 400)] * 2
    )


def test_word_repeat_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    # Synthetic passages: 60 words (239 bytes) and 100 words (499 bytes).
    short_passage = " ".join(f"a{n:02}" for n in range(60))
    long_passage = " ".join(f"b{n:03}" for n in range(100))
    texts = [
        f"one {short_passage}",
        f"{short_passage} two",
        long_passage,
        long_passage,
        generate_text(1, 200),
        None,
    ]
    report_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_tuples(
        report_df, "doc_id", "n_removed", "n_repeated_words"
    ) == [
        (0, 0, 60),
        (1, 0, 60),
        (2, 499, 100),
        (3, 499, 100),
        (4, 0, 0),
        (5, 0, 0),
    ]
