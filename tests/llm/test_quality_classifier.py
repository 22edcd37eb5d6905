"""Test the boosted trees' held-out accuracy and check predictions against a naive traversal."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chatbazaar.llm.boosting import fit_boosted_trees
from chatbazaar.llm.corpus import TABLE_SCHEMAS
from chatbazaar.llm.quality_classifier import (
    FEATURE_NAMES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from chatbazaar.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, create_df, read_rows, collect_sorted_tuples


def generate_labelled_corpus(count):
    texts = [
        generate_text(n, 40) if n % 2 else generate_text(n, 40).upper()
        for n in range(count)
    ]
    return list(enumerate(texts)), [(n, n % 2) for n in range(count)]


def test_trees_learn_feature_interaction_and_match_naive_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0)).astype(int)
    model = fit_boosted_trees(features[:2_000], labels[:2_000])
    probabilities = model.predict(features)
    assert np.mean((probabilities > 0.5)[2_000:] == labels[2_000:]) > 0.97

    for row, probability in zip(features[:20], probabilities):
        margin = model.bias
        for offset in range(0, len(model.value), 2 << model.depth):
            node = 1
            while node < 1 << model.depth:
                node = 2 * node + (
                    row[model.feature[offset + node]] > model.threshold[offset + node]
                )
            margin += model.value[offset + node]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_text_features_match_expected_values():
    null_features, features = extract_text_features(
        pa.array([None, "Go go GO go\n12345!"])
    )
    assert not null_features.any()
    assert {
        name: value
        for name, value in zip(FEATURE_NAMES, features, strict=True)
        if value
    } == {
        "bytes": 18,
        "words": 5,
        "mean_word_bytes": 14 / 5,
        "short_words": 4 / 5,
        "distinct_words": 2 / 5,
        "distinct_triples": 2 / 3,
        "lower_case": 5 / 18,
        "capitals": 3 / 18,
        "digits": 5 / 18,
        "blanks": 3 / 18,
        "line_breaks": 1 / 18,
        "exclamations": 1 / 18,
    }


def test_held_out_accuracy_on_sample_data(spark, small_dir):
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(quality_scores(spark, small_dir))
    }
    labels = [
        label
        for label in read_rows(small_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    is_correct = [
        rows_by_id[label["doc_id"]]["predicted"] == label["quality"] for label in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs, labels = generate_labelled_corpus(80)
    before = collect_sorted_tuples(
        quality_scores(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    )
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 4 == 2)) for n, label in labels
    ]
    after = collect_sorted_tuples(
        quality_scores(
            spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
        )
    )
    assert flipped_labels != labels and after == before


def test_scores_edge_case_rows_with_capped_training_sample(spark):
    rows, labels = generate_labelled_corpus(200)
    edge_case_rows = [
        (None, text) for text in (*EDGE_CASE_TEXTS, generate_text(1, 100_000))
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], *edge_case_rows]), "score"
    )
    edge_case_labels = [(None, 1), (0, None), (1, 7), (2, 1), (3, 1), (999, 0)]
    labels_df = with_conflicting_columns(
        create_df(spark, TABLE_SCHEMAS["labels"], labels + edge_case_labels)
    )
    scored_rows = collect_dicts(
        score_quality(
            docs_df, train_quality_model(docs_df, labels_df, max_training_rows=60)
        )
    )
    assert len(scored_rows) == 201 + len(edge_case_rows) and all(
        0 < row["score"] < 1 for row in scored_rows
    )
    scores = {row["text"]: row["score"] for row in scored_rows}
    assert scores[None] == scores[""]
    assert all((scores[text] > 0.5) == n % 2 for n, text in rows)
