"""Test quality rules against counts and distances computed in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from chatbazaar.llm.divergence import (
    drop_low_quality,
    fit_reference_table,
    fit_references,
    evaluate_quality,
)
from chatbazaar.llm.queries import quality_verdicts
from corpus_pipeline import apply_quality_rules
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_in,
    write_corpus,
)
from tests.support import collect_dicts, read_rows, collect_sorted_tuples


def reference_counts(text):
    words = words_in(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def jensen_shannon_distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


def test_counts_for_edge_case_texts_without_references(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b#", "😀", "<|>", " ", " ", "\n", "\n", "\r\n", " "]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 60_000),
        "a b c a b c",
        "a a a a",
        "a a a a",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    rows = collect_dicts(evaluate_quality(docs, []))
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not row["base_failed"] and row["word_distance"] is None
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_drops_corrupted_text_and_keeps_prose_regardless_of_language_label(spark):
    clean_rows = [
        (n, generate_text(n, 60 + 9 * n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    mislabelled_rows = [
        (40, generate_text(40, 300, "de"), None),
        (41, generate_text(41, 300, "de"), "en"),
    ]
    unknown_lang_rows = [
        (42, " ".join(f"λέξη{chr(0x4E00 + n)}" for n in range(200)), "el")
    ]
    sample = generate_text(50, 300)
    keywords = " ".join(word for word in sample.split() if len(word) > 4)
    corrupted_texts = [sample.upper(), sample.replace(" ", "### "), keywords]
    rows = [
        *clean_rows,
        *mislabelled_rows,
        *unknown_lang_rows,
        *((50 + n, text, "en") for n, text in enumerate(corrupted_texts)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "kept")
    references = fit_references(docs, common_words=10)
    assert [(ref.lang, ref.words[0]) for ref in references] == [
        ("de", "der"),
        ("en", "the"),
    ]
    filtered_df = drop_low_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (n, "mine") for n in range(43)
    ]

    (row,) = collect_dicts(evaluate_quality(docs, references).filter("doc_id = 10"))
    text, english_ref = row["text"], references[1]
    common_word_counts = [text.split().count(word) for word in english_ref.words]
    char_counts = [
        sum(map(predicate, text))
        for predicate in (str.islower, str.isspace, str.isupper)
    ]
    class_counts = [*char_counts, 0, 0, text.count("."), 0, 0]
    assert row["nearest_lang"] == "en"
    assert row["class_distance"] == pytest.approx(
        jensen_shannon_distance(class_counts, english_ref.class_shares)
    )
    word_counts = [*common_word_counts, row["n_words"] - sum(common_word_counts)]
    assert row["word_distance"] == pytest.approx(
        jensen_shannon_distance(word_counts, english_ref.word_shares)
    )


def test_quality_rules_apply_to_rare_languages(spark, tmp_path):
    # The prose and its corrupted variants are synthetic. German is under 0.1% of the language labels.
    sample = generate_text(50, 300, "de")
    keywords = " ".join(word for word in sample.split() if len(word) > 4)
    corrupted_texts = [sample.upper(), sample.replace(" ", "### "), keywords]
    clean_rows = [
        (n, generate_text(n, 300, "de"), lang)
        for n, lang in enumerate([*["de"] * 6, None, "en"])
    ]
    rare_lang_rows = [
        *clean_rows,
        *((n, text, "de") for n, text in enumerate(corrupted_texts, 8)),
    ]
    rows = [
        *rare_lang_rows,
        *((n, generate_text(n, 60), "en") for n in range(100, 10_100)),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)

    quality_df = quality_verdicts(spark, corpus_dir).filter("doc_id < 100")
    expected = [(n, False, n < 8) for n in range(11)]
    assert (
        sorted(collect_sorted_tuples(quality_df, "doc_id", "base_failed", "kept"))
        == expected
    )
    filtered_df = apply_quality_rules(
        spark, create_documents_df(spark, rows), corpus_dir
    ).filter("doc_id < 100")
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(8)]


def test_block_joined_references_match_collected_references(spark, either_plan):
    # The languages, the prose and its corrupted variants are synthetic.
    langs = [None, *(f"l{n}" for n in range(8))]
    clean_rows = [
        (n, generate_text(n, 1_100, ["en", "de"][n % 9 % 2]), langs[n % 9])
        for n in range(27)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50, 200, "de"),
        generate_text(51, 200).upper(),
    ]
    edge_case_rows = [
        (None, text, lang) for text, lang in zip(texts, langs[1:], strict=True)
    ]
    unknown_lang_rows = [(60, texts[-1], "el"), (61, texts[-1], None)]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, clean_rows[0], *edge_case_rows, *unknown_lang_rows]
        ),
        "block",
        "_key",
    )
    references_df = fit_reference_table(docs)
    collected_df, joined_df = (
        evaluate_quality(docs, references_df, block_size=size) for size in (9, 2)
    )
    assert joined_df.dtypes == collected_df.dtypes
    rows = joined_df.collect()
    assert Counter(rows) == Counter(collected_df.collect())
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        [*range(27), 0, None, 60]
    )


def test_quality_verdicts_match_sample_data_labels(spark, small_dir):
    results_by_id = {
        row["doc_id"]: row for row in collect_dicts(quality_verdicts(spark, small_dir))
    }
    for doc in read_rows(small_dir, "documents"):
        assert (
            reference_counts(doc["text"]).items()
            <= results_by_id[doc["doc_id"]].items()
        )
    labelled_results = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(small_dir, "labels")
    ]
    high_quality_kept = [
        row["kept"]
        for row, quality in labelled_results
        if quality and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row, quality in labelled_results if not quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
