"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes define whitespace as the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, by default the tokens separated by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a null-safe document join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("check")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `func` references it, even inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def typed_literal(value: object, ddl: str) -> Column:
    """Build a nested literal of the given type, passed to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def find_floor_entry(entries: list[dict], ddl: str, key: Column) -> Column:
    """Binary search sorted `entries` for the last one with `low` <= `key`, or return null."""
    table = typed_literal(entries, f"array<struct<{ddl}>>")
    steps = [1 << bit for bit in reversed(range(len(entries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(table, index + step)["low"] <= key, index + step).otherwise(
            index
        )

    return F.get(
        table, F.aggregate(typed_literal(steps, "array<int>"), F.lit(-1), advance)
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (`start`, `end`) spans and return them in sorted order."""

    def merge(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        # With starts and ends sorted separately, gaps occur where a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _span)

    return bind(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the ranges from 0 to `length` not covered by sorted, disjoint (start, end) spans."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), length.cast("int"))
    return F.zip_with(starts, ends, _span)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
