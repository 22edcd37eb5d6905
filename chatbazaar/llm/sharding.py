"""Range-partition rows into shards of nearly equal byte size using histogram sort.

Each round computes exact byte and row counts between candidate key boundaries, using a narrow table
of keys and sizes. Only key ranges with a splitter still outside its tolerance get new probes. The
full rows are shuffled once, after all splitters are known.

Each shard is subdivided into range partitions, so every shuffle partition has work even with few
shards. The histogram gives each partition's row offset, so partitions are numbered independently.
A splitter cannot separate rows with the same key, so hot keys that cause skew are salted.

See Kale and Krishnan, "A comparison based parallel sorting algorithm" (ICPP 1993).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import find_floor_entry, text_or_empty
from chatbazaar.llm.frames import get_unused_column_names
from chatbazaar.operators.frames import with_pushdown_barrier
from chatbazaar.operators.ordering import with_row_numbers
from chatbazaar.scratch import materialize, scratch_scope

# A stored record consists of its text and a 64-bit length.
RECORD_HEADER_BYTES = 8
MIN_PROBES_PER_ROUND = 4_096
PROBES_PER_SPLITTER = 16
# Partitions only balance tasks, so their boundaries may be off by this fraction of a partition.
PARTITION_TOLERANCE = 0.1

_SORT_KEY_SCHEMA = "struct<major: bigint, minor: bigint>"


class _KeyRange(NamedTuple):
    """A histogram bucket between adjacent probes: its key bounds, total bytes and row count."""

    low: tuple[int, int]
    high: tuple[int, int]
    size: int
    rows: int


def record_size() -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the record header size."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order_by: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the consecutive zero-based row index within the shard.

    Rows are sorted by the integer `order_by`, nulls first, with a seeded hash of `doc_id` as the
    tiebreaker. Without `order_by` this is a reproducible shuffle that distributes duplicate texts
    like any others. Each boundary is within `tolerance` (a fraction of a shard's `size`) of its
    ideal position, or else at the nearest row boundary. Shards may be empty if there are too few
    rows or a single text is larger than a shard.

    Rows with the same `order_by` and `doc_id`, including nulls, get adjacent slots in one shard
    unless that would skew shards or tasks. In that case they are shuffled as if they had distinct
    IDs. A null or negative size counts as 0. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"the number of shards must be positive, not {num_shards}")
    doc_hash = F.xxhash64(F.lit(f"shard {seed}"), "doc_id")
    major = (
        F.lit(0)
        if order_by is None
        else F.coalesce(order_by.cast("long"), F.lit(-(2**63)))
    )
    row_size = F.greatest(
        (record_size() if size is None else size).cast("long"), F.lit(0)
    )
    key_col, partition_col, task_col = get_unused_column_names(
        docs, "key", "piece", "task"
    )
    key_fields = (major.cast("long").alias("major"), doc_hash.alias("minor"))
    keyed_docs = docs.withColumn(key_col, F.struct(*key_fields))
    key = F.col(key_col)

    spark = docs.sparkSession
    partitions_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    while True:
        with scratch_scope(spark):
            key_sizes = materialize(
                keyed_docs.select(key.alias("key"), row_size.alias("size"))
            )
            partitions, hot_keys = _plan_range_partitions(
                key_sizes, num_shards, partitions_per_shard, tolerance
            )
        if not hot_keys:
            break
        keyed_docs = _salt_hot_keys(keyed_docs, key_col, row_size, hot_keys)

    partition = find_floor_entry(
        partitions,
        f"low: {_SORT_KEY_SCHEMA}, task: int, shard: int, first_slot: bigint",
        key,
    )
    assigned_docs = keyed_docs.withColumn(partition_col, partition).withColumn(
        task_col, F.col(partition_col)["task"]
    )
    index_in_partition = (
        F.row_number().over(Window.partitionBy(task_col).orderBy(key)) - 1
    )
    return (
        assigned_docs.repartitionById(max(len(partitions), 1), task_col)
        .withColumn("shard", F.col(partition_col)["shard"])
        .withColumn("slot", F.col(partition_col)["first_slot"] + index_in_partition)
        .drop(key_col, partition_col, task_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _salt_hot_keys(
    keyed_docs: DataFrame, key_col: str, row_size: Column, hot_keys: set[int]
) -> DataFrame:
    """Salt each minor key in `hot_keys` with the row's number among rows with the same sort key."""
    key = F.col(key_col)
    is_hot_key = key["minor"].isin(hot_keys)
    # monotonically_increasing_id() is nondeterministic, so materialize the IDs before sorting.
    columns = (key, row_size, F.monotonically_increasing_id(), F.struct("*"))
    hot_rows = materialize(
        keyed_docs.filter(is_hot_key).select(*columns).toDF("key", "size", "at", "row")
    )
    salted_struct = F.col("row").withField(
        f"{key_col}.minor", F.xxhash64("key.minor", "position")
    )
    salted_rows = with_row_numbers(hot_rows, ["size", "at"], ["key"]).select(
        salted_struct.alias("row")
    )
    return keyed_docs.filter(~is_hot_key).union(
        materialize(salted_rows).select("row.*")
    )


def _plan_range_partitions(
    key_sizes: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[dict], set[int]]:
    """Return the non-empty partitions in key order, with their lower bound, shard and first slot.

    Also returns any hot minor keys that keep a boundary too far from its target.
    """
    buckets = _collect_range_stats(key_sizes.withColumn("probe", F.lit(0)))
    total_size = sum(bucket.size for bucket in buckets)
    num_partitions = num_shards * partitions_per_shard
    if not buckets:
        return [], set()
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        boundaries = [0]
        unresolved_buckets = []
        hot_keys = set()
        for index in range(1, num_partitions):
            target = total_size * index // num_partitions
            bucket_index = min(bisect_right(byte_offsets, target), len(buckets)) - 1
            boundaries.append(
                min(
                    bucket_index,
                    bucket_index + 1,
                    key=lambda edge: abs(byte_offsets[edge] - target),
                )
            )
            max_error_ratio = (
                PARTITION_TOLERANCE / num_partitions
                if index % partitions_per_shard
                else tolerance / num_shards
            )
            bucket, error = buckets[bucket_index], abs(
                byte_offsets[boundaries[-1]] - target
            )
            if bucket.low != bucket.high:
                if error > max_error_ratio * total_size:
                    unresolved_buckets.append(bucket)
            elif error > max(
                PARTITION_TOLERANCE * total_size / num_partitions,
                bucket.size / bucket.rows,
            ):
                hot_keys.add(bucket.low[1])
        if not unresolved_buckets:
            return (
                _build_partitions(boundaries, buckets, partitions_per_shard),
                hot_keys,
            )
        buckets_to_split = set(unresolved_buckets)
        num_probes = max(
            MIN_PROBES_PER_ROUND, PROBES_PER_SPLITTER * len(unresolved_buckets)
        ) // len(buckets_to_split)
        buckets = sorted(
            [
                *(set(buckets) - buckets_to_split),
                *_split_key_ranges(key_sizes, sorted(buckets_to_split), num_probes),
            ]
        )


def _split_key_ranges(
    key_sizes: DataFrame, buckets: list[_KeyRange], num_probes: int
) -> list[_KeyRange]:
    """Split each bucket at up to `num_probes` evenly spaced keys, in one pass over `key_sizes`."""
    ranges = []
    for bucket in buckets:
        same_major = bucket.low[0] == bucket.high[0]
        width = (
            bucket.high[1] - bucket.low[1]
            if same_major
            else bucket.high[0] - bucket.low[0]
        )
        shift = (width // num_probes).bit_length()
        ranges.append(
            {
                "low": _key(bucket.low),
                "high": _key(bucket.high),
                "tied": same_major,
                "shift": shift,
            }
        )
    key, key_range = F.col("key"), F.col("span")
    floor_range = find_floor_entry(
        ranges,
        f"low: {_SORT_KEY_SCHEMA}, high: {_SORT_KEY_SCHEMA}, tied: boolean, shift: int",
        key,
    )
    sub_bucket = F.expr("shiftright(if(span.tied, key.minor, key.major), span.shift)")
    rows_in_range = with_pushdown_barrier(key_sizes, "span", floor_range).filter(
        key <= key_range["high"]
    )
    return _collect_range_stats(
        rows_in_range.withColumn("probe", F.struct(key_range["low"], sub_bucket))
    )


def _collect_range_stats(bucketed_sizes: DataFrame) -> list[_KeyRange]:
    bounds = (
        agg_func(F.col("key")[field])
        for agg_func in (F.min, F.max)
        for field in ("major", "minor")
    )
    stats = (
        bucketed_sizes.groupBy("probe")
        .agg(*bounds, F.sum("size"), F.count("*"))
        .drop("probe")
    )
    return [_KeyRange(row[0:2], row[2:4], *row[4:]) for row in stats.collect()]


def _build_partitions(
    boundaries: list[int], buckets: list[_KeyRange], partitions_per_shard: int
) -> list[dict]:
    row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
    partitions = []
    for index, (start, end) in enumerate(
        zip(boundaries, [*boundaries[1:], len(buckets)])
    ):
        if start < end:
            shard = index // partitions_per_shard
            first_slot = (
                row_offsets[start]
                - row_offsets[boundaries[shard * partitions_per_shard]]
            )
            lower_bound = _key(buckets[start].low)
            partitions.append(
                {
                    "low": lower_bound,
                    "task": len(partitions),
                    "shard": shard,
                    "first_slot": first_slot,
                }
            )
    return partitions


def _key(key: tuple[int, int]) -> dict[str, int]:
    return {"major": key[0], "minor": key[1]}
