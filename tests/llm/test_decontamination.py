"""Test benchmark decontamination against a brute-force n-gram scan in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from chatbazaar.llm.corpus import TABLE_SCHEMAS
from chatbazaar.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples


def reference_overlap(text, items, window_words):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(window_words, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        matched_positions,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_reference_on_small_vocabulary(
    spark, max_broadcast_bytes
):
    rng = random.Random(0)
    vocabulary = ["a", "A", "b", "É", "é", "k", "K", "c_d", "e-"]

    def generate_random_text(max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(2, max_words)))

    items = [
        *((n, generate_random_text(9)) for n in range(12)),
        (20, None),
        (21, "?!"),
        (None, "one"),
    ]
    items += [items[0], (100, items[1][1])]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(60) for _ in range(80)),
        f"{generate_text(1, 50_000)} {items[2][1]}",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (8, texts[8])])
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark, TABLE_SCHEMAS["benchmark"], items)
    )
    rows = collect_dicts(
        find_contamination(
            docs, benchmark_df, window_words=4, max_broadcast_bytes=max_broadcast_bytes
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        actual = (row["n_words"], row["n_hit"], row["item_ids"], positions)
        assert actual == reference_overlap(texts[row["doc_id"]], items, 4)


def test_drops_contaminated_documents_and_removes_spans(spark):
    contaminated_text = "> Intro. What IS two, plus two? Outro: what is two"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "same id, clean"),
        (None, "two plus two"),
        (2, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_df(
        spark, TABLE_SCHEMAS["benchmark"], [(7, "What is two plus two?")]
    )
    contamination_df = find_contamination(docs, benchmark_df, window_words=3)

    filtered_df = drop_contaminated(docs, contamination_df)
    redacted_df = remove_contaminated_spans(docs, contamination_df)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (1, "same id, clean"),
        (2, None),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (None, ""),
        *[(1, "> Intro. Outro: ")] * 2,
        (1, "same id, clean"),
        (2, None),
    ]
