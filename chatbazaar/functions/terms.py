"""Pattern matching for user-entered search terms.

Terms match as case-insensitive substrings. '%' matches any sequence of characters and '_' matches
a single character. A backslash escapes the next character, and a trailing backslash is literal.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_like_pattern(term: Column) -> Column:
    """Build the lowercase LIKE pattern for a search term.

    Spark rejects a backslash before an ordinary character or at the end of a pattern, so the
    former is dropped and the latter is escaped.
    """
    escaped = F.regexp_replace(
        F.lower(term), r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3"
    )
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def matches_any(pattern: Column, *columns: Column | str) -> Column:
    """Return whether any column matches a pattern from `build_like_pattern`."""
    return matches_any_lowercased(pattern, *map(F.lower, columns))


def matches_any_lowercased(
    pattern: Column, *lowercased_columns: Column | str
) -> Column:
    """Match like `matches_any`, on columns lowercased in advance for reuse across many patterns."""
    return reduce(or_, (F.like(column, pattern) for column in lowercased_columns))


def extract_literal_segments(pattern: Column) -> Column:
    """Extract the literal segments of a LIKE pattern. Any matching text contains all of them."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def character_ngrams(text: Column, length: int) -> Column:
    """Extract all substrings of the given length in a single pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
