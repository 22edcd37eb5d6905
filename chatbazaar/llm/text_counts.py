"""Row-level column expressions for exact word, symbol and repetition counts within a text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import WORD_PATTERN, bind

SYMBOLS = "#*$%&|<>"
NGRAM_SIZE = 3


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def repeated_line_count(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def sorted_ngrams(words: Column) -> Column:
    """Return each `NGRAM_SIZE`-word n-gram with its `start`, sorted so duplicates are adjacent."""
    ngram_count = F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    shifted_words = (
        F.slice(words, offset + 1, ngram_count).alias(f"w{offset}")
        for offset in range(NGRAM_SIZE)
    )
    starts = F.slice(F.sequence(F.lit(0), ngram_count), 1, ngram_count).alias("start")
    return F.sort_array(F.arrays_zip(*shifted_words, starts))


def repeated_word_count(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur at least twice in `sorted_ngrams` output."""

    def ngrams_equal(left: Column, right: Column) -> Column:
        # Compare the last word first, since adjacent sorted n-grams most often differ there.
        offsets = reversed(range(NGRAM_SIZE))
        return reduce(
            Column.__and__,
            (left[f"w{offset}"] == right[f"w{offset}"] for offset in offsets),
        )

    def is_repeated(ngram: Column, index: Column) -> Column:
        return ngrams_equal(ngram, F.get(ngrams, index - 1)) | ngrams_equal(
            ngram, F.get(ngrams, index + 1)
        )

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(NGRAM_SIZE)
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return bind(
        F.sort_array(F.filter(ngrams, is_repeated)["start"]), count_covered_words
    )


def count_occurrences(values: Column) -> Column:
    """Return a map from each distinct array element to its number of occurrences."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.transform(
            sorted_values,
            lambda value, i: F.when(
                ~value.eqNullSafe(F.get(sorted_values, i + 1)), i + 1
            ),
        )
        return bind(
            F.array_compact(run_ends),
            lambda ends: F.map_from_arrays(
                F.transform(ends, lambda end: F.get(sorted_values, end - 1)),
                F.transform(
                    ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
                ),
            ),
        )

    return bind(F.sort_array(values), run_length_encode)
