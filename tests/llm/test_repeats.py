"""Test suffix arrays against a naive sort, and repeat removal against brute-force window counts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from chatbazaar.llm.repeats import find_repeated_words, find_repeats, remove_repeats
from chatbazaar.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_dicts, read_rows, collect_sorted_tuples


def reference_repeat_removal(texts, min_bytes):
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1))

    counts = Counter(
        window_hash for data in encoded_texts for window_hash in hash_windows(data)
    )
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for i, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                repeat_mask[i : i + min_bytes] = True
        n_spans = np.count_nonzero(np.diff(repeat_mask.astype(int), prepend=0) == 1)
        yield np.frombuffer(data, np.uint8)[
            ~repeat_mask
        ].tobytes(), repeat_mask.sum(), n_spans


def assert_removal_matches_reference(spark, texts, min_bytes, crowd=64):
    docs_df = create_documents_df(spark, enumerate(texts))
    cleaned_df = remove_repeats(docs_df, find_repeats(docs_df, min_bytes, crowd=crowd))
    actual = collect_sorted_tuples(
        cleaned_df, "doc_id", "kept_bytes", "n_removed", "n_spans"
    )
    assert [row[1:] for row in actual] == list(
        reference_repeat_removal(texts, min_bytes)
    )


@pytest.mark.parametrize("depth", [2, 5, 9, 20, 1_000])
def test_suffix_and_lcp_arrays_match_reference(depth):
    rng = random.Random(depth)
    for _ in range(150):
        alphabet = rng.choice([b"a", b"ab", b"\x00\xff", b"abcdefg"])
        data = bytes(rng.choices(alphabet, k=rng.randint(1, 60)))
        data = data[:9] * rng.randrange(6) + data[:1] * rng.choice([0, 30]) + data
        text = np.frombuffer(data, np.uint8)
        suffixes = build_suffix_array(text, depth)
        prefixes = [data[i : i + depth] for i in suffixes]
        assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
        assert build_lcp_array(text, suffixes, depth).tolist() == [0, *expected_lcp]


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    ascii_texts = [generate_text(seed, 200).replace("é", "e") for seed in range(4)]
    long_text = generate_text(9, 20_000)
    texts = [
        *(f"{n}{ascii_texts[0][:400]}{n}" for n in range(2)),
        *(f"{n}{ascii_texts[1][:399]}{n}" for n in range(2)),
        ascii_texts[2][:250],
        ascii_texts[2][250:500],
        ascii_texts[2][:500],
        f"{ascii_texts[3][:450]}|{ascii_texts[3][:450]}",
        "z" * 400,
        "y" * 401,
        "x" * 30_000,
        long_text,
        long_text[7_800:8_700],
        *EDGE_CASE_TEXTS,
    ]
    assert_removal_matches_reference(spark, texts, 400)


def test_handles_skew_from_duplicates_and_boilerplate_in_multiple_rounds(spark):
    base = generate_text(1, 300)
    boilerplate = generate_text(2, 30)
    near_duplicates = (make_near_duplicate(base, seed, 3) for seed in range(150))
    boilerplate_texts = (
        f"{generate_text(seed, 70)} {boilerplate} {generate_text(-seed - 500, 70)}"
        for seed in range(10, 160)
    )
    assert_removal_matches_reference(
        spark, [*[base] * 150, *near_duplicates, *boilerplate_texts], 400, crowd=4
    )


def test_removal_matches_reference_on_short_strings_with_small_alphabet(spark):
    rng = random.Random(0)
    assert_removal_matches_reference(
        spark,
        ["".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(60)],
        11,
        crowd=8,
    )


def test_removal_matches_reference_on_sample_data(spark, tiny_dir):
    assert_removal_matches_reference(
        spark, [row["text"] for row in read_rows(tiny_dir, "documents")], 400
    )


def test_handles_null_and_duplicate_ids_and_split_multibyte_characters(spark):
    rows = [
        (None, "1 0123456789é"),
        (1, "2-0123456789è"),
        (1, "unique and long"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *[(2, "a repeated row")] * 2]), "n_spans"
    )
    cleaned_df = remove_repeats(docs_df, find_repeats(docs_df, 10))
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "kept_bytes", "n_spans"
    ) == [
        (None, "1 ", b"1 \xa9", 1),
        (1, "2-", b"2-\xa8", 1),
        (1, "unique and long", b"unique and long", 0),
        *[(2, "", b"", 1)] * 2,
        (3, None, b"", 0),
    ]
    assert {
        row[name] for row in collect_dicts(cleaned_df) for name in CONFLICTING_COLUMNS
    } == {"mine"}


def reference_word_spans(texts, min_words):
    def extract_ngrams(text):
        words = words_in(ascii_lower(text))
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    for doc_id, text in enumerate(texts):
        starts = (
            i for i, ngram in enumerate(extract_ngrams(text)) if counts[ngram] > 1
        )
        covered = {start + offset for start in starts for offset in range(min_words)}
        boundaries = sorted(covered ^ {i + 1 for i in covered})
        if boundaries:
            yield doc_id, [
                {"start": a, "end": b}
                for a, b in zip(boundaries[::2], boundaries[1::2])
            ]


def test_repeated_word_spans_match_reference(spark, tiny_dir):
    long_text = generate_text(9, 6_000)
    texts = [
        *(f"before{n} {generate_text(1, 50)} after{n}" for n in range(12)),
        *(f"before{n} {generate_text(2, 49)} after{n}" for n in range(300)),
        generate_text(3, 60),
        generate_text(3, 60).replace(" ", " \n").replace("a", "A"),
        long_text,
        " ".join(long_text.split()[2_020:2_080]),
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(tiny_dir, "documents")),
    ]
    spans_df = find_repeated_words(
        create_documents_df(spark, enumerate(texts)), crowd=4
    )
    assert collect_sorted_tuples(spans_df, "doc.doc_id", "word_spans") == list(
        reference_word_spans(texts, 50)
    )
