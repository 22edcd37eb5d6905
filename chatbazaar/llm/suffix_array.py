"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successor, about half) are sorted directly. L-type
suffixes are larger than their successor, so their order is induced in one ascending scan of the
buckets. Both builders limit comparisons to `depth` bytes, which keeps long repeats cheap.

See Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (SPIRE 1999),
and Ko and Aluru, "Space efficient linear time construction of suffix arrays" (CPM 2003).
"""

from __future__ import annotations

import numpy as np

from chatbazaar.llm.blocks import (
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    find_run_starts,
    start_offsets,
)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of non-empty `text`, sorted by at least the first `depth` bytes."""
    run_starts = find_run_starts(text)
    run_bytes = text[run_starts]
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    run_length_at = np.repeat(run_lengths.astype(np.int32), run_lengths)
    return _induced_sort(
        text, _sort_lms_suffixes(text, is_s_type, depth), run_length_at
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each entry in `suffixes` with the previous one, capped at `depth`.

    If two adjacent suffixes start with the same byte and their successors are also adjacent, their
    LCP is one more than that of the successors. Bytes are compared only at the end of such a chain.
    """
    size = len(text)
    previous = np.full(size + 1, -2)
    previous[suffixes[1:]] = suffixes[:-1]
    is_chained = (previous[1:] == previous[:-1] + 1) & (
        text == text.take(previous[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(~is_chained)
    has_previous = previous[chain_ends] >= 0
    match_ends = chain_ends.copy()
    match_ends[has_previous] += _common_prefix_length(
        text, chain_ends[has_previous], previous[chain_ends[has_previous]], depth
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1))[suffixes] - suffixes,
        depth,
    )


def _sort_lms_suffixes(
    text: np.ndarray, is_s_type: np.ndarray, depth: int
) -> np.ndarray:
    """Sort S-type suffixes by their text up to the next S-type offset, then by prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    count = len(starts)
    gaps = np.diff(starts, append=len(text))
    # Each symbol encodes a byte and its suffix type, so matching substrings have the same length.
    symbols = np.append(
        2 * text.astype(np.int32) + is_s_type + 1, np.zeros(3, np.int32)
    )
    triples = symbols[:-2] << 20 | symbols[1:-1] << 10 | symbols[2:]
    order = (
        np.sort(triples[starts].astype(np.int64) << 32 | np.arange(count)) & 0xFFFFFFFF
    )
    rank = np.append(np.ones(count, np.int64), 0)

    def break_ties(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort complete groups of tied indices by 32-bit keys and return those still tied."""
        suffix_ids = order[indices]
        sort_keys = rank[suffix_ids] << 32 | keys
        permutation = np.argsort(sort_keys, kind="stable")
        suffix_ids = suffix_ids[permutation]
        is_group_start = run_start_mask(sort_keys[permutation])
        order[indices] = suffix_ids
        rank[suffix_ids] = np.maximum.accumulate(indices * is_group_start) + 1
        return indices[~(is_group_start & np.append(is_group_start[1:], True))]

    tied = np.arange(count)
    is_tied = np.zeros(count, bool)
    bytes_compared = 0
    while len(tied) and bytes_compared < depth:
        tied = break_ties(tied, triples[starts[order[tied]] + bytes_compared])
        bytes_compared += 3
        reached_next = gaps[order[tied]] < bytes_compared
        is_tied[tied[reached_next]] = True
        tied = tied[~reached_next]

    tied, stride = np.flatnonzero(is_tied), 1
    while len(tied) and stride < depth:
        suffix_ids = order[tied]
        groups, keys = rank[suffix_ids], rank.take(suffix_ids + stride, mode="clip")
        # Most ties come from duplicate text and persist, so sort only groups whose keys differ.
        needs_split = np.zeros(count + 1, bool)
        needs_split[groups[run_start_mask(keys) & ~run_start_mask(groups)]] = True
        split_indices = np.flatnonzero(needs_split[groups])
        break_ties(tied[split_indices], keys[split_indices])
        stride *= 2
    return starts[order]


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_length_at: np.ndarray
) -> np.ndarray:
    """Fill the buckets in byte order, inducing their L-type predecessors into later buckets."""
    bucket_sizes = np.bincount(text, minlength=256)
    s_suffixes_by_byte = np.split(
        s_suffixes, np.cumsum(np.bincount(text[s_suffixes], minlength=256))
    )
    heads = start_offsets(bucket_sizes)
    tails = heads.copy()
    suffixes = np.empty(len(text), np.int64)

    def append_to_buckets(positions: np.ndarray) -> None:
        first_bytes = text[positions]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(tails, counts)] = positions[
            np.argsort(first_bytes, kind="stable")
        ]
        tails[:] += counts

    append_to_buckets(np.array([len(text) - 1]))
    for byte in np.flatnonzero(bucket_sizes):
        # Each appended position ends a run of this byte. Earlier positions follow by distance.
        run_ends = suffixes[heads[byte] : tails[byte]]
        lengths = run_length_at[run_ends]
        distances = concat_ranges(0, lengths)
        l_suffixes = (np.repeat(run_ends, lengths) - distances)[
            np.argsort(distances, kind="stable")
        ]
        bucket = np.concatenate([l_suffixes, s_suffixes_by_byte[byte]])
        suffixes[heads[byte] : heads[byte] + bucket_sizes[byte]] = bucket
        predecessors = bucket[bucket > 0] - 1
        append_to_buckets(predecessors[text[predecessors] > byte])
    return suffixes


def _common_prefix_length(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    words = sliding_uint64(text).copy()
    max_lengths = np.minimum(len(text) - np.maximum(left, right), depth)
    prefix_lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        prefix_lengths[active_pairs] += trailing_zeros >> 3
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(prefix_lengths, max_lengths)
