"""Tokenize a block of texts and build their word shingle sets.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text's shingle set contains its
distinct n-grams of `width` words. A text with fewer words yields a single shingle of all its words,
and a text with no words yields an empty set.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chatbazaar.llm import blocks


class TokenizedTexts(NamedTuple):
    """Concatenated word bytes, the length of each word, and the word count of each text."""

    letters: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class ShingleSets(NamedTuple):
    """Shingle sets flattened into one array of integer tokens, with the size of each set."""

    tokens: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    data, text_offsets = blocks.flatten_text_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(blocks.run_start_mask(is_word_byte), True)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & is_word_byte)
    word_bytes = data[is_word_byte]
    word_bytes += ((word_bytes >= ord("A")) & (word_bytes <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )
    return TokenizedTexts(
        word_bytes,
        inclusive_ends - starts + 1,
        np.diff(np.searchsorted(starts, text_offsets)),
    )


def build_hashed_shingle_sets(words: TokenizedTexts, width: int) -> ShingleSets:
    """Build shingle sets whose tokens are 64-bit hashes, consistent across blocks."""
    padded, starts, shingle_counts = _pad_word_values(
        _hash_words(words), words.counts, width
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = blocks.mix64(hashes + padded[offset:][: len(hashes)])
    return _deduplicate_shingles(hashes[starts], shingle_counts)


def build_exact_shingle_sets(words: TokenizedTexts, width: int) -> ShingleSets:
    """Build shingle sets whose tokens are collision-free dictionary IDs, local to this block."""
    word_ids = (
        _dictionary_encode(blocks.to_binary_array(words.letters, words.lengths)) + 1
    )
    padded, starts, shingle_counts = _pad_word_values(word_ids, words.counts, width)
    shingles = np.ascontiguousarray(sliding_window_view(padded, width)[starts]).reshape(
        -1
    )
    lengths = np.full(len(starts), width * shingles.itemsize)
    return _deduplicate_shingles(
        _dictionary_encode(blocks.to_binary_array(shingles.view(np.uint8), lengths)),
        shingle_counts,
    )


def encode_words(words: TokenizedTexts, bytes_per_word: int) -> pa.Array:
    """Encode each text as its word hashes, each truncated to `bytes_per_word` bytes (at most 8)."""
    codes = _hash_words(words).view(np.uint8).reshape(-1, 8)[:, :bytes_per_word]
    return blocks.to_binary_array(codes.flatten(), words.counts * bytes_per_word)


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word in 8-byte lanes, mixing each lane with the word's remaining byte count."""
    lane_counts = (words.lengths + 7) >> 3
    lane_offsets = 8 * blocks.concat_ranges(0, lane_counts)
    remaining = (np.repeat(words.lengths, lane_counts) - lane_offsets).astype(np.uint64)
    positions = (
        np.repeat(blocks.start_offsets(words.lengths), lane_counts) + lane_offsets
    )
    lane_values = blocks.sliding_uint64(words.letters)[positions] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    prefix_sums = np.cumsum(blocks.mix64(blocks.mix64(lane_values) + remaining))
    return np.diff(prefix_sums[np.cumsum(lane_counts) - 1], prepend=np.uint64(0))


def _pad_word_values(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return word values zero-padded after each text, shingle offsets and shingles per text."""
    text_starts = blocks.start_offsets(word_counts + width)
    padded = np.zeros(len(values) + width * (len(word_counts) + 1), values.dtype)
    padded[blocks.concat_ranges(text_starts, word_counts)] = values
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return padded, blocks.concat_ranges(text_starts, shingle_counts), shingle_counts


def _deduplicate_shingles(
    tokens: np.ndarray, shingle_counts: np.ndarray
) -> ShingleSets:
    offsets = np.append(0, np.cumsum(shingle_counts))
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = blocks.run_start_mask(tokens)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        tokens[is_first], np.diff(np.append(0, np.cumsum(is_first))[offsets])
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().copy()
