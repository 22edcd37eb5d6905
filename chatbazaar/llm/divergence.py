"""Quality filtering based on a document's divergence from typical text in any language.

Each language's reference consists of two distributions: character classes, and the most common
words plus one bucket for all others. Lists, all-caps text, symbol noise and keyword stuffing have a
high Jensen-Shannon distance from every reference. Texts below a minimum length fail outright; above
it, the thresholds are widened to account for sampling noise in short texts.

Fitting aggregates over the whole corpus. Evaluation compares each document with every reference,
and needs no shuffle unless there are too many references to collect.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.llm import text_counts
from chatbazaar.llm.expressions import bind, typed_literal, text_or_empty, extract_words
from chatbazaar.llm.frames import get_unused_column_names, with_computed_columns
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize

# Lowercase letters, plus the letters and marks of caseless scripts.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Character classes counted in addition to plain letters, spaces and the catch-all class.
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "line breaks and tabs": r"\x09-\x0D",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    "exclamations": "!?¡¿",
}

_REFERENCES_SCHEMA = (
    "array<struct<lang: string, class_shares: array<double>,"
    " words: array<string>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last of `word_shares` covers all other words."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distance limits range from 0 to 1 and assume a very long document."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    # Extra tolerance, as a multiple of the divergence expected from sampling noise alone.
    chance_allowance: float = 1.5


def fit_reference_table(
    docs: DataFrame, *, common_words: int = 20, min_words: int = 1_000
) -> DataFrame:
    """Fit one reference per `lang` on all of `docs`, a trusted corpus or the one being evaluated.

    Returns a materialized table with the fields of `LanguageReference`. Every language with at
    least `min_words` words gets a row, including null, regardless of its share of the corpus.

    Class shares are medians over documents, so they are robust to a minority of low-quality texts.
    If most of a language is low quality, that becomes the baseline; a trusted corpus avoids this.
    """
    texts = docs.filter(F.col("text") != "").select(
        F.struct("lang").alias("language"), "text"
    )
    stats = _median_class_shares(texts).join(
        _find_most_common_words(texts, common_words), "language"
    )
    counts = F.col("commonest.count")
    other_count = F.col("total") - _array_sum(counts).cast("long")
    references = stats.filter(F.col("total") >= min_words).select(
        "language.lang",
        _normalize_counts(F.col("medians")).alias("class_shares"),
        F.col("commonest.word").alias("words"),
        _normalize_counts(F.array_append(counts, other_count)).alias("word_shares"),
    )
    return materialize(references)


def fit_references(
    docs: DataFrame, *, common_words: int = 20, min_words: int = 1_000
) -> list[LanguageReference]:
    """Collect the rows of `fit_reference_table`, sorted by language, for inspection or reuse."""
    return _collect_references(
        fit_reference_table(docs, common_words=common_words, min_words=min_words)
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    *,
    block_size: int = 1_000,
) -> DataFrame:
    """Add text counts, distances to the nearest reference and a `kept` flag to each row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    `base_failed` flags texts that are too short or too repetitive. Any other text is kept if its
    `class_distance` and `word_distance` from one reference, `nearest_lang`, are both within their
    thresholds. A wrong or null `lang` is therefore harmless; ties are broken by language name.

    Distance checks are skipped if the declared language has no reference, or if there are no
    references at all. A null or empty text has zero counts and null distances, and fails. Duplicate
    rows get the same result.

    A table with more than `block_size` references is joined in blocks instead of being collected.
    Both paths compare every text with every reference, so `block_size` does not affect the result.
    """
    text = text_or_empty()
    words_col, ngrams_col, match_col = get_unused_column_names(
        docs, "words", "windows", "outcome"
    )
    is_dataframe = isinstance(references, DataFrame)
    num_blocks = math.ceil(references.count() / block_size) if is_dataframe else 1
    if num_blocks > 1:
        joined = _compare_with_reference_blocks(
            docs, references, num_blocks, rules, match_col
        )
        compared = joined.withColumn(words_col, extract_words(text))
    else:
        reference_list = _collect_references(references) if is_dataframe else references
        tokenized = docs.withColumn(words_col, extract_words(text))
        compared = _compare_with_literal_references(
            tokenized, F.col(words_col), reference_list, rules, match_col
        )

    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": text_counts.symbol_count(text),
        "n_dup_lines": text_counts.repeated_line_count(text),
        "n_repeat_words": text_counts.repeated_word_count(F.col(ngrams_col)),
    }
    with_counts = with_computed_columns(
        compared.withColumn(ngrams_col, text_counts.sorted_ngrams(F.col(words_col))),
        {name: count.cast("long") for name, count in counts.items()},
    )

    n_words = F.col("n_words")
    nearest = F.col(match_col)["nearest"]
    too_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    diverges = (F.col("lang").isNull() | F.col(match_col)["is_known"]) & (
        nearest["strain"] > 1
    )
    quality_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~F.coalesce(diverges, F.lit(False)),
        **{
            name: nearest[name]
            for name in ("nearest_lang", "class_distance", "word_distance")
        },
    }
    return with_counts.withColumns(quality_columns).drop(
        words_col, ngrams_col, match_col
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    packed = docs.select("text", "lang", F.struct("*").alias("row"))
    return evaluate_quality(packed, references, rules).filter("kept").select("row.*")


def _collect_references(references: DataFrame) -> list[LanguageReference]:
    collected = (LanguageReference(**row.asDict()) for row in references.collect())
    return sorted(
        collected, key=lambda reference: (reference.lang is None, reference.lang)
    )


def _compare_with_literal_references(
    docs: DataFrame,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
    output_col: str,
) -> DataFrame:
    """Add the `_find_nearest_reference` result as `output_col`, with references as a literal."""
    class_counts_col, word_counts_col = get_unused_column_names(
        docs, "classes", "common"
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    histograms = {
        class_counts_col: _count_character_classes(text_or_empty()),
        word_counts_col: text_counts.count_occurrences(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    }
    block = typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    best_match = _find_nearest_reference(
        block, F.col(class_counts_col), F.col(word_counts_col), F.size(words), rules
    )
    return with_computed_columns(
        with_computed_columns(docs, histograms), {output_col: best_match}
    ).drop(class_counts_col, word_counts_col)


def _compare_with_reference_blocks(
    docs: DataFrame,
    references: DataFrame,
    num_blocks: int,
    rules: QualityRules,
    output_col: str,
) -> DataFrame:
    """Add the best `_find_nearest_reference` result across all reference blocks as `output_col`."""
    blocks = references.groupBy(F.pmod(F.hash("lang"), F.lit(num_blocks))).agg(
        F.collect_list(F.struct(*references.columns)).alias("block")
    )
    texts = docs.select("text", "lang", extract_words(text_or_empty()).alias("words"))
    join_key = F.struct(F.sha2(text_or_empty(), 256).alias("digest"), "lang")
    histograms = {
        "key": join_key,
        "classes": _count_character_classes(text_or_empty()),
        "tally": text_counts.count_occurrences(F.col("words")),
        "n_words": F.size("words"),
    }
    pairs = with_computed_columns(texts, histograms).crossJoin(blocks.select("block"))
    # Map lookups are linear scans, so first restrict the map to the block's vocabulary.
    word_counts = bind(
        F.array_intersect(F.flatten("block.words"), F.map_keys("tally")),
        lambda words: F.map_from_arrays(
            words, F.transform(words, lambda word: F.col("tally")[word])
        ),
    )
    block_match = bind(
        word_counts,
        lambda counts: _find_nearest_reference(
            F.col("block"), F.col("classes"), counts, F.col("n_words"), rules
        ),
    )
    best_match = F.struct(
        F.min("outcome.nearest").alias("nearest"),
        F.max("outcome.is_known").alias("is_known"),
    )
    (key_col,) = get_unused_column_names(docs, "key")
    by_text = with_computed_columns(pairs, {"outcome": block_match}).groupBy(
        F.col("key").alias(key_col)
    )
    matches = materialize(by_text.agg(best_match.alias(output_col)))
    return lookup_join(
        docs.withColumn(key_col, join_key), matches, key_col, spread_by=[]
    ).drop(key_col)


def _find_nearest_reference(
    block: Column,
    class_counts: Column,
    word_counts: Column,
    n_words: Column,
    rules: QualityRules,
) -> Column:
    """Return the `nearest` match in a reference array and whether it has `lang` (`is_known`)."""
    candidates = F.transform(
        block,
        lambda reference: _compute_reference_distances(
            reference, class_counts, word_counts, n_words, rules
        ),
    )
    return F.struct(
        F.when(n_words > 0, F.array_min(candidates)).alias("nearest"),
        F.array_contains(block["lang"], F.col("lang")).alias("is_known"),
    )


def _compute_reference_distances(
    reference: Column,
    class_counts: Column,
    word_counts: Column,
    n_words: Column,
    rules: QualityRules,
) -> Column:
    """Return both distances to a reference, preceded by `strain`, the max distance/limit ratio."""

    def normalize_distance(
        distance: Column, threshold: float, shares: Column, sample_size: Column
    ) -> Column:
        sampling_noise = (F.size(shares) - 1) / (8 * math.log(2) * sample_size)
        return distance / F.sqrt(threshold**2 + rules.chance_allowance * sampling_noise)

    def build_result(distances: Column) -> Column:
        max_ratio = F.greatest(
            normalize_distance(
                distances[0],
                rules.max_class_distance,
                reference["class_shares"],
                _array_sum(class_counts),
            ),
            normalize_distance(
                distances[1], rules.max_word_distance, reference["word_shares"], n_words
            ),
        )
        return F.struct(
            max_ratio.alias("strain"),
            reference["lang"].alias("nearest_lang"),
            distances[0].alias("class_distance"),
            distances[1].alias("word_distance"),
        )

    vocab_counts = F.transform(
        reference["words"], lambda word: F.coalesce(word_counts[word], F.lit(0))
    )
    word_histogram = bind(
        vocab_counts,
        lambda counts: F.array_append(
            counts, (n_words - _array_sum(counts)).cast("int")
        ),
    )
    class_distance = bind(
        _array_sum(class_counts),
        lambda total: _jensen_shannon_distance(
            class_counts, total, reference["class_shares"]
        ),
    )
    word_distance = _jensen_shannon_distance(
        word_histogram, n_words, reference["word_shares"]
    )
    return bind(F.array(class_distance, word_distance), build_result)


def _jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the base-2 distance between a histogram of `total` items and a distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts, shares, lambda n, q: kl_term(n / total, q) + kl_term(q, n / total)
    )
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _count_character_classes(text: Column) -> Column:
    """Count plain letters, spaces, each of `CHARACTER_CLASSES` and all other characters."""
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def build_histogram(remaining: Column) -> Column:
        base_counts = bind(
            space_count, lambda n: F.array(F.length(text) - F.length(remaining) - n, n)
        )
        chars_by_class = (
            F.regexp_replace(remaining, f"[^{char_class}]+", "")
            for char_class in CHARACTER_CLASSES.values()
        )
        return bind(
            F.array(*map(F.length, chars_by_class)),
            lambda counts: F.concat(
                base_counts, counts, F.array(F.length(remaining) - _array_sum(counts))
            ),
        )

    # A cheap first pass removes most of the text, leaving less for the Unicode patterns to scan.
    prefiltered = F.regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    return bind(
        F.regexp_replace(prefiltered, f"[{PLAIN_LETTERS}]+", ""), build_histogram
    )


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are rounded to thousandths, so an exact median needs at most 1,001 counters.
    """
    with_counts = with_computed_columns(
        texts,
        {"classes": _count_character_classes(F.col("text")), "n": F.length("text")},
    )
    class_indices = range(len(CHARACTER_CLASSES) + 3)
    medians = (
        F.median(F.round(1000 * F.col("classes")[i] / F.col("n")))
        for i in class_indices
    )
    return with_counts.groupBy("language").agg(F.array(*medians).alias("medians"))


def _find_most_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each language's word count (`total`) and top plain-letter words (`commonest`)."""
    # The capture group is empty for all other words, so they share a single counter.
    plain_words = F.regexp_extract_all(
        "text", F.lit(rf"([{PLAIN_LETTERS}]++)(?!\S)|\S+"), 1
    )
    counts = texts.select(
        "language.lang", F.explode(plain_words).alias("word")
    ).groupBy("lang", "word")
    counts = counts.count().withColumn("language", F.struct("lang"))
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    window = Window.partitionBy("language").orderBy(
        F.col("word") == "", F.desc("count"), "word"
    )
    top_words = counts.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_n
    )
    entry = F.when(F.col("word") != "", F.struct("rank", "word", "count"))
    word_lists = top_words.groupBy("language").agg(
        F.sort_array(F.collect_list(entry)).alias("commonest")
    )
    return totals.join(word_lists, "language")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return bind(
        _array_sum(counts),
        lambda total: F.transform(
            counts, lambda n: F.when(total > 0, n / total).otherwise(0.0)
        ),
    )
