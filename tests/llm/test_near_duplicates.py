"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from chatbazaar.llm import near_duplicates
from chatbazaar.llm.near_duplicates import (
    PartitionLimits,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from chatbazaar.llm.segment_index import SimilarityConfig
from chatbazaar.llm.shingles import (
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_sorted_tuples


def shingle_set(text, width=5):
    words = words_in(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, similarity):
    sets = {texts.index(text): shingle_set(text, similarity.width) for text in texts}
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    threshold = Fraction(str(similarity.threshold))
    return sorted(pair for pair in pairs if pair[2] and pair[2] >= threshold * pair[3])


def reference_clusters(texts):
    labels = [
        texts.index(text) if words_in(text) else n for n, text in enumerate(texts)
    ]
    for a, b, *_ in reference_similar_pairs(texts, SimilarityConfig()):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_set(text)), labels[n]) for n, text in enumerate(texts)]


def generate_near_duplicate_texts():
    """Generate borderline duplicates, an edit chain, prefixes across size bands and boilerplate."""
    rng = random.Random(0)
    base = generate_text(1, 120)
    chain = [generate_text(2, 90)]
    for seed in range(12):
        chain.append(make_near_duplicate(chain[-1], seed, 2))
    words = generate_text(3, 200).split()
    long_text = generate_text(4, 30_000)
    texts = [
        *(make_near_duplicate(base, seed, rng.randrange(6)) for seed in range(60)),
        *chain,
        *(
            " ".join(words[:count])
            for count in (1, 4, 5, 7, 8, 28, 36, 52, 68, 69, 100, 132, 200)
        ),
        *(
            f"{generate_text(5, 60)} {generate_text(seed, rng.randrange(4, 30))}"
            for seed in range(100, 150)
        ),
        *(generate_text(seed, 80) for seed in range(200, 220)),
        *(
            base.upper().replace("É", "é"),
            base.replace(" ", "\n\t"),
            long_text,
            make_near_duplicate(long_text, 0, 500),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = generate_near_duplicate_texts()
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected_sizes = [len(shingle_set(text, width)) for text in texts]
    assert build_hashed_shingle_sets(words, width).sizes.tolist() == expected_sizes
    assert build_exact_shingle_sets(words, width).sizes.tolist() == expected_sizes


@pytest.mark.parametrize(
    "limits", [PartitionLimits(), PartitionLimits(long_list=2, tile_texts=3)]
)
def test_groups_match_reference_clusters(spark, limits):
    texts = generate_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), limits=limits
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(texts)


@pytest.mark.parametrize(["threshold", "long_list"], [(0.75, 1), (0.75, 999), (0.4, 4)])
def test_jaccard_join_finds_all_similar_pairs_in_small_dense_sets(
    spark, threshold, long_list
):
    rng = random.Random(1)
    similarity = SimilarityConfig(threshold, width=1)
    vocabs = [
        [f"w{n}-{k}" for k in range(size)]
        for n, size in enumerate([3, 6, 11, 20, 40] * 3)
    ]
    samples = (
        rng.sample(vocab, rng.randint(len(vocab) // 2, len(vocab)))
        for vocab in vocabs * 12
    )
    texts = [" ".join(words) for words in samples]
    limits = PartitionLimits(long_list, tile_texts=8)
    pairs_df, _ = jaccard_join(
        create_documents_df(spark, enumerate(texts)), similarity, limits
    )
    assert collect_sorted_tuples(pairs_df) == reference_similar_pairs(texts, similarity)


def test_prunes_comparisons_for_large_clusters_with_shared_boilerplate(
    spark, monkeypatch
):
    boilerplate = generate_text(0, 20)
    tile_row_counts = []
    original_verify = near_duplicates._verify
    texts = [
        make_near_duplicate(
            f"{boilerplate} {generate_text(1 + n % 3, 100)}", n, 1 + 6 * (n % 100 == 99)
        )
        for n in range(900)
    ]

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)),
        limits=PartitionLimits(tile_texts=10),
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(texts)
    # A full self-join of each cluster would replicate every text to 30 tiles on each side.
    assert sum(tile_row_counts) < len(texts) * 60 / 4


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        *[(1, text)] * 3,
        (2, make_near_duplicate(text, 0, 1)),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (5, "one text"), (5, "another")]),
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
