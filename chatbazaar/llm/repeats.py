"""Exact substring deduplication across a corpus, using suffix arrays.

A corpus-wide suffix array would not fit on one machine, and is not needed. A *window* is a
substring of the minimum repeat length, and its *anchor* (minimizer) is the lowest hash among its
substrings of a fixed, shorter length. Equal windows have equal anchors, so only the text around
each repeated anchor needs to be sorted together. That text is partitioned by the anchor's *home*
key, derived from one of the passages containing it. This co-locates the anchors of a duplicated
passage and keeps their overlapping text contiguous.

Hot (`crowded`) anchors are salted across many groups instead. Each group marks its local repeats
and forwards one copy of each distinct window. The next round uses longer anchors to separate
windows that only shared a substring, until an anchor covers a whole window. This keeps every group
small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm import blocks, shingles
from chatbazaar.llm.expressions import (
    bind,
    document_key,
    complement_spans,
    merge_spans,
    total_span_length,
    text_or_empty,
)
from chatbazaar.llm.frames import join_findings, settle, get_unused_column_names
from chatbazaar.llm.suffix_array import build_lcp_array, build_suffix_array
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize_and_clean_up

WINDOWS_PER_PASSAGE = 8_192
# The slack (window length minus anchor length) shrinks by this factor each round.
SLACK_DIVISOR = 20

_DOC_KEY_DDL = "doc struct<doc_id: bigint, check: int>"
_HASH_BLOCK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_LENGTH = 1 << 20
_WORD_CODE_BYTES = 4


def find_repeats(docs: DataFrame, length: int = 400, *, crowd: int = 64) -> DataFrame:
    """Find the byte spans covered by substrings of `length` UTF-8 bytes that occur more than once.

    Returns one row per affected document: `doc` (see `document_key`) and its maximal `spans`
    (zero-based, end exclusive). Every occurrence counts, including the first, overlapping ones and
    those in the same document. Substrings never cross documents, so null, empty and shorter texts
    have no repeats. Duplicate rows count as repeats of each other. Anchors that occur in more than
    `crowd` runs of windows are salted, which affects performance but never the result.
    """
    texts = docs.filter(F.octet_length("text") >= length).select(
        *_keyed_bytes_columns()
    )
    return _find_repeated_spans(texts, length, crowd)


def find_repeated_words(
    docs: DataFrame, words: int = 50, *, crowd: int = 64
) -> DataFrame:
    """Find the word spans covered by sequences of `words` words that occur more than once.

    This catches passages of many short words that have too few bytes for `find_repeats`. The output
    is like that function's, but with `word_spans`, measured in words. Words are split as in
    `shingles`, ignoring spacing and ASCII case. The suffix arrays sort a 32-bit hash of each word,
    so no repeat is missed, and two different words collide with probability one in four billion.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.split_into_blocks(batch["all"]):
                codes = shingles.encode_words(
                    shingles.split_words(batch["all"][block]), _WORD_CODE_BYTES
                )
                yield pa.record_batch(
                    [batch["doc"][block], codes.cast(pa.binary())], ["doc", "all"]
                )

    length = words * _WORD_CODE_BYTES
    encoded = docs.select(*_keyed_bytes_columns()).mapInArrow(
        encode, f"{_DOC_KEY_DDL}, all binary"
    )
    repeats = _find_repeated_spans(
        encoded.filter(F.length("all") >= length), length, crowd
    )
    # A window that is not aligned to a word code is one complete word short of the minimum.
    spans = F.filter(
        F.transform("spans", _to_word_span), lambda span: span.end - span.start >= words
    )
    return repeats.select("doc", spans.alias("word_spans")).filter(
        F.size("word_spans") > 0
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the `find_repeats` spans from `text` and add `kept_bytes`, `n_removed` and `n_spans`.

    `kept_bytes` holds the exact remaining bytes, and is empty for null text. `text` stays valid
    UTF-8, as partial characters at span boundaries are also dropped. Null text stays null.
    """
    join_key, spans_name = get_unused_column_names(docs, "doc", "spans")
    spans = F.col(spans_name)

    def concat_remaining(clean: Callable[[Column], Column]) -> Column:
        def extract_segments(data: Column) -> Column:
            return F.transform(
                complement_spans(spans, F.length(data)),
                lambda gap: clean(
                    F.substr(data, gap.start + 1, gap.end - gap.start).cast("string")
                ),
            )

        return F.concat_ws("", bind(F.col("text").cast("binary"), extract_segments))

    is_unchanged = spans.isNull()
    raw_text = F.when(is_unchanged, text_or_empty()).otherwise(
        concat_remaining(lambda segment: segment)
    )
    valid_text = concat_remaining(
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("�"))
    )
    output_columns = {
        "kept_bytes": raw_text.cast("binary"),
        "n_removed": F.coalesce(total_span_length(spans), F.lit(0)),
        "n_spans": F.when(is_unchanged, 0).otherwise(F.size(spans)).cast("long"),
        "text": F.when(is_unchanged, F.col("text")).otherwise(valid_text),
    }
    doc_spans = repeats.select("doc", "spans").toDF(join_key, spans_name)
    return (
        join_findings(docs, document_key(), doc_spans, "left")
        .withColumns(output_columns)
        .drop(spans_name)
    )


def _keyed_bytes_columns() -> list[Column]:
    return [document_key().alias("doc"), F.col("text").cast("binary").alias("all")]


def _to_word_span(span: Column) -> Column:
    """Convert a byte span to the span of words whose codes it fully contains."""
    start = F.ceil(span.start / _WORD_CODE_BYTES)
    end = F.floor(span.end / _WORD_CODE_BYTES)
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _find_repeated_spans(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the `spans` of `all` covered by repeated windows, per `doc`.

    Each text must be at least `length` bytes long.
    """
    if not 2 <= length <= _MAX_LENGTH or crowd < 2:
        raise ValueError(
            f"length must be from 2 to {_MAX_LENGTH}, and crowd at least 2"
        )

    def search() -> DataFrame:
        passages = _split_into_passages(texts, length)
        slack = 2 * length // 3
        round_spans = []
        while not round_spans or not passages.isEmpty():
            anchor_runs = settle(
                _find_anchor_runs(passages, length, slack, seed=len(round_spans))
            )
            excerpts = _extract_excerpts(
                passages, _build_routes(anchor_runs, slack, crowd), length
            )
            results = settle(_compare_excerpts(excerpts, length))
            round_spans.append(results.filter("data IS NULL"))
            passages = results.filter("data IS NOT NULL").select("doc", "start", "data")
            slack //= SLACK_DIVISOR
        spans = merge_spans(F.collect_set(F.struct("start", "end")))
        return union_by_name(round_spans).groupBy("doc").agg(spans.alias("spans"))

    return materialize_and_clean_up(texts.sparkSession, search)


def _split_into_passages(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping passages so that each window is in exactly one passage."""
    starts = F.sequence(F.lit(0), F.length("all") - length, F.lit(WINDOWS_PER_PASSAGE))
    data = F.substring("all", F.col("start") + 1, WINDOWS_PER_PASSAGE + length - 1)
    return texts.withColumn("start", F.explode(starts)).select(
        "doc", "start", data.alias("data")
    )


def _find_anchor_runs(
    passages: DataFrame, length: int, slack: int, seed: int
) -> DataFrame:
    """Find each passage's runs of consecutive windows, `first` to `last`, that share an `anchor`.

    `places` counts the distinct positions of the anchor within the run.
    """

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for block in blocks.split_into_blocks(batch["data"], _HASH_BLOCK_BYTES):
                passage_ids, *rest = _find_block_anchor_runs(
                    batch["data"][block], length, slack, seed
                )
                runs.append((passage_ids + block.start, *rest))
            passage_ids, anchors, *int_fields = map(np.concatenate, zip(*runs))
            key_columns = batch.select(["doc", "start"]).take(passage_ids).columns
            columns = [
                *key_columns,
                anchors.view(np.int64),
                *(field.astype(np.int32) for field in int_fields),
            ]
            yield pa.record_batch(
                columns, ["doc", "start", "anchor", "first", "last", "places"]
            )

    schema = (
        f"{_DOC_KEY_DDL}, start int, anchor bigint, first int, last int, places int"
    )
    return passages.mapInArrow(find_runs, schema)


def _find_block_anchor_runs(
    texts: pa.Array, length: int, slack: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each run's passage index, anchor, first and last window, and anchor position count."""
    data, offsets = blocks.flatten_text_bytes(texts)
    width = length - slack
    units, unit_bytes = (
        (blocks.sliding_uint64(data)[:-8], 8)
        if width >= 8
        else (data.astype(np.uint64), 1)
    )
    hashes = blocks.mix64(
        _aggregate_sliding_windows(
            units + np.uint64(seed), unit_bytes, width, lambda a, b: blocks.mix64(a) + b
        )
    )
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _aggregate_sliding_windows(packed_hashes, 1, slack + 1, np.minimum)

    is_new_minimizer = blocks.run_start_mask(minimizers)
    is_new_minimizer[offsets[:-1]] = True
    windows = np.flatnonzero(is_new_minimizer)
    passage_ids = np.searchsorted(offsets, windows, "right") - 1
    in_bounds = windows <= offsets[passage_ids + 1] - length
    windows = windows[in_bounds]
    passage_ids = passage_ids[in_bounds]
    anchors = hashes[minimizers[windows] & _POSITION_MASK]

    run_starts = np.flatnonzero(
        blocks.run_start_mask(anchors) | blocks.run_start_mask(passage_ids)
    )
    passage_ids = passage_ids[run_starts]
    first_windows = windows[run_starts]
    last_windows = np.minimum(
        np.append(first_windows[1:], len(data)) - 1, offsets[passage_ids + 1] - length
    )
    position_counts = np.diff(run_starts, append=len(windows))
    return (
        passage_ids,
        anchors[run_starts],
        first_windows - offsets[passage_ids],
        last_windows - offsets[passage_ids],
        position_counts,
    )


def _aggregate_sliding_windows(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `span` to `width` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _build_routes(anchor_runs: DataFrame, slack: int, crowd: int) -> DataFrame:
    """Build the `routes` for each `passage`: the window runs to compare and their target groups."""
    # A run has about half a window per byte of slack, so about 64 anchors share a home key.
    home_key = F.xxhash64("doc", "start", F.floor(F.col("first") / (32 * (slack + 1))))
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        F.count("*").alias("holders"),
        F.min(home_key).alias("home"),
    )
    repeated_anchors = settle(anchor_stats.filter("places > 1").drop("places"))
    # Round up to a power of two so that adjacent anchors found in nearly the same passages are
    # salted consistently.
    num_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("holders") / crowd)))).cast("long")
    is_hot = F.col("holders") > crowd
    group = F.xxhash64("home", is_hot, F.pmod(F.hash("doc", "start"), num_salts))
    route = F.struct("first", "last", group.alias("group"), is_hot.alias("crowded"))
    routed = lookup_join(
        anchor_runs, repeated_anchors, "anchor", spread_by=["doc", "start"], how="inner"
    )
    routes = bind(F.sort_array(F.collect_set(route)), _merge_adjacent_routes)
    return settle(
        routed.groupBy(_passage_key().alias("passage")).agg(routes.alias("routes"))
    )


def _passage_key() -> Column:
    return F.struct("doc", "start")


def _merge_adjacent_routes(routes: Column) -> Column:
    """Merge contiguous routes that target the same group. `routes` must be sorted."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~((left.last + 1).eqNullSafe(right.first) & (left.group == right.group))

    start_routes = F.filter(
        routes, lambda route, i: is_boundary(F.get(routes, i - 1), route)
    )
    end_routes = F.filter(
        routes, lambda route, i: is_boundary(route, F.get(routes, i + 1))
    )
    return F.zip_with(
        start_routes, end_routes, lambda start, end: start.withField("last", end.last)
    )


def _extract_excerpts(passages: DataFrame, routes: DataFrame, length: int) -> DataFrame:
    """Extract the text for each route, partitioned and sorted by group."""
    routed = join_findings(passages, _passage_key(), routes, "inner")
    excerpts = routed.select("doc", "start", "data", F.inline("routes")).selectExpr(
        "doc",
        "start + first AS start",
        f"substring(data, first + 1, last - first + {length}) AS data",
        "group",
        "crowded",
    )
    # Suffix sorting is expensive relative to the input size, so partitions must not be coalesced.
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return excerpts.repartition(num_partitions, "group").sortWithinPartitions("group")


def _compare_excerpts(excerpts: DataFrame, length: int) -> DataFrame:
    """Return repeated byte spans (null `data`) and spans for the next round (non-null `data`)."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        pending_bytes = 0
        current_group = None
        for group, rows in blocks.iter_runs_by_key(batches, "group"):
            can_split = rows["crowded"][0].as_py()
            for block in (
                blocks.split_into_blocks(rows["data"]) if can_split else [slice(None)]
            ):
                # Buffering several excerpts per block also ensures that hot groups shrink.
                is_full = pending_bytes >= max(
                    blocks.BLOCK_BYTES, 4 * (WINDOWS_PER_PASSAGE + length)
                )
                if is_full and (can_split or group != current_group):
                    yield from _compare_block(pa.concat_batches(pending), length)
                    pending, pending_bytes = [], 0
                pending.append(rows[block])
                pending_bytes = pending_bytes + pending[-1]["data"].nbytes
                current_group = group
        if pending:
            yield from _compare_block(pa.concat_batches(pending), length)

    return excerpts.mapInArrow(
        compare_partition, f"{_DOC_KEY_DDL}, start int, end int, data binary"
    )


def _compare_block(excerpts: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    text, offsets = blocks.flatten_text_bytes(excerpts["data"])
    sizes = np.diff(offsets)
    is_window = np.zeros(len(text), bool)
    is_window[blocks.concat_ranges(offsets[:-1], sizes - length + 1)] = True
    suffixes = build_suffix_array(text, length)
    windows = suffixes[is_window[suffixes]]
    matches_previous = build_lcp_array(text, windows, length) == length
    repeated_windows = windows[
        matches_previous | np.append(matches_previous[1:], False)
    ]
    distinct_windows = np.minimum.reduceat(windows, np.flatnonzero(~matches_previous))
    is_hot = np.repeat(excerpts["crowded"].to_numpy(zero_copy_only=False), sizes)

    for selected, with_data in (
        (repeated_windows, False),
        (distinct_windows[is_hot[distinct_windows]], True),
    ):
        mask = np.zeros(len(text) + 1, bool)
        mask[selected + 1] = True
        run_starts, run_ends = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2).T
        span_lengths = run_ends - run_starts + length - 1
        row_ids = np.searchsorted(offsets, run_starts, "right") - 1
        starts = excerpts["start"].to_numpy()[row_ids] + run_starts - offsets[row_ids]
        data = pa.nulls(len(row_ids))
        if with_data:
            data = blocks.to_binary_array(
                text[blocks.concat_ranges(run_starts, span_lengths)], span_lengths
            )
        bounds = (starts.astype(np.int32), (starts + span_lengths).astype(np.int32))
        columns = [excerpts["doc"].take(row_ids), *bounds, data.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc", "start", "end", "data"])
