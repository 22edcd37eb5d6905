"""Detect and mask secrets using regex patterns and a characters-per-token heuristic.

A tokenizer's vocabulary consists of subwords of real words, so prose and names average three or
more characters per token, and random keys fewer than two. This detects keys from any vendor without
knowing their format. Digests and identifiers are equally random but not secret, so the heuristic
allowlists them. Scanning is a single pass without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import complement_spans, merge_spans

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern for byte-level BPE. Bytes are only merged within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Secret kinds detected by regex alone: (pattern, capture group of the secret, its minimum length).
PATTERN_KINDS = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Longer letter sequences may be either words or keys, and must be tokenized to tell them apart.
MAX_WORD_LETTERS = 15
_WORD_LENGTH_LOOKAHEAD = (
    f"(?!.*(?:[A-Za-z][a-z]{{{MAX_WORD_LETTERS}}}|[A-Z]{{{MAX_WORD_LETTERS + 1}}}))"
)
# Strings that may look random to a tokenizer but are not keys.
ALLOWLIST_PATTERNS = {
    "MD5, SHA-1 or SHA-2 digest": "|".join(
        f"[0-9a-fA-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128)
    ),
    "named digest": r"(?i:md5|sha-?(?:1|224|256|384|512))[-_].+",
    "UUID": r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "word, number, name or path": (
        _WORD_LENGTH_LOOKAHEAD
        + r"[+/_-]*(?:(?:(?:[A-Z]?[a-z]+|[A-Z]+)\d*|\d+)(?:[+/_-]+|$))*"
    ),
    "camel-case name": _WORD_LENGTH_LOOKAHEAD
    + r"(?:[a-z]{2,})?(?:[A-Z][a-z]{2,})+\d{0,4}",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# BPE merging is quadratic in pre-token length, so long strings are tokenized in slices.
_SLICE_CHARACTERS = 256


def find_secrets(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, an array of spans with `kind`, `start` and `end`.

    Offsets are zero-based code points, end exclusive. Each kind in `PATTERN_KINDS` is matched
    independently, giving leftmost non-overlapping matches. Kind 'random' is any sequence of at
    least `min_length` key characters that is not contained in one of those matches, is not
    allowlisted, and averages fewer than `max_chars_per_token` characters per token. Spans are
    sorted by start, then by kind in that order. An assignment's span covers its value, or starts
    at the keyword if `whole_matches` is set.

    `vocabulary` is the path to a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` under
    TOKENIZER_DIR. Null or empty text has no spans, and duplicate rows get identical spans.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    candidate_pattern = f"{KEY_CHARACTER_PATTERN}{{{min_length},}}={{0,2}}"
    rules = {**PATTERN_KINDS, RANDOM_KIND: (candidate_pattern, 0, min_length)}
    allowlist = re.compile("|".join(ALLOWLIST_PATTERNS.values()), re.ASCII)

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_tokenizer = cache(lambda: _load_tokenizer(broadcast_ranks.value))

        def is_random(candidate: str) -> bool:
            if allowlist.fullmatch(candidate.rstrip("=")):
                return False
            return len(candidate) < max_chars_per_token * _count_tokens(
                get_tokenizer(), candidate
            )

        for texts in batches:
            yield pa.array(
                _scan(texts, rules, is_random, whole_matches), _SPANS_ARROW_TYPE
            )

    return docs.withColumn("secrets", scan(F.make_valid_utf8("text")))


def mask_secrets(scanned: DataFrame, mask: str = "<secret>") -> DataFrame:
    """Replace each merged `find_secrets` span in `text` with `mask`. Null text stays null."""
    text = F.col("text")
    gaps = complement_spans(merge_spans(F.col("secrets")), F.length(text))
    segments = F.transform(
        gaps, lambda gap: F.substr(text, gap.start + 1, gap.end - gap.start)
    )
    return scanned.withColumn(
        "text", F.when(text.isNotNull(), F.concat_ws(mask, segments))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    )


def _scan(
    texts: pa.Array, rules: dict, is_random: Callable[[str], bool], whole_matches: bool
) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in rules.items():
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span(0 if whole_matches else group))
                for match in regex.finditer(texts[row].as_py())
                if len(match[group]) >= min_length
                and (kind != RANDOM_KIND or is_random(match[group]))
            ]
    return [
        list(_drop_covered_random_spans(sorted(spans, key=lambda span: span[1])))
        for spans in spans_by_row
    ]


def _drop_covered_random_spans(spans: list[tuple]) -> Iterator[tuple]:
    """Drop 'random' spans contained in a span of another kind. `spans` must be sorted by start."""
    max_end = 0
    for kind, start, end in spans:
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _load_tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_tokens(tokenizer: tiktoken.Encoding, text: str) -> int:
    slices = (
        text[start : start + _SLICE_CHARACTERS]
        for start in range(0, len(text), _SLICE_CHARACTERS)
    )
    return sum(len(tokenizer.encode_ordinary(text_slice)) for text_slice in slices)
