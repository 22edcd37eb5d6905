"""A read-only string dictionary that executors memory-map instead of loading.

Each shard is an Arrow file of keys, values and the keys' 64-bit xxHash digests, sorted by digest.
All workers on a host share the mapped pages, and a lookup only touches the pages visited by its
binary search, so the dictionary can be far larger than a worker's memory.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.files import Folder
from chatbazaar.scratch import scratch_path

SHARD_BYTES = 32 << 20


def publish_index(
    entries: DataFrame, size: int, shard_bytes: int = SHARD_BYTES
) -> list[str]:
    """Write distinct (key, value) strings to sorted shards and distribute them to all executors.

    `size` is the approximate total size of the entries in bytes. Returns one file name per shard,
    or an empty string for an empty shard. Tasks serialize the shards, and the driver writes them to
    the shared directory one at a time.
    """
    spark = entries.sparkSession
    file_names = [""] * max(math.ceil(size / shard_bytes), 1)
    index_dir = scratch_path(spark, "index")

    def serialize_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("digest").drop_columns("shard")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, sorted_shard.schema) as writer:
            writer.write_table(sorted_shard.combine_chunks())
        return pa.table(
            {"shard": shard["shard"][:1], "file": [sink.getvalue().to_pybytes()]}
        )

    hashed = entries.toDF("key", "value").withColumn("digest", F.xxhash64("key"))
    sharded = hashed.withColumn(
        "shard", F.pmod("digest", F.lit(len(file_names))).cast("int")
    )
    shards = sharded.repartitionById(len(file_names), "shard").groupBy("shard")
    for shard_id, content in shards.applyInArrow(
        serialize_shard, "shard int, file binary"
    ).toLocalIterator():
        file_names[shard_id] = f"digests-{uuid.uuid4().hex}.arrow"
        Folder(spark, index_dir).create_bytes(file_names[shard_id], content)
        spark.sparkContext.addFile(f"{index_dir}/{file_names[shard_id]}")
    return file_names


def look_up(index: Sequence[str], keys: Column) -> Column:
    """Map an array of string keys to their values in a published index; missing keys give null."""

    @F.arrow_udf("array<string>")
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = [
            _memory_map_shard(SparkFiles.get(name)) if name else None for name in index
        ]
        for key_lists, digests in batches:
            values = search_shards(
                shards, key_lists.flatten(), digests.flatten().to_numpy()
            )
            yield pa.ListArray.from_arrays(
                pc.subtract(key_lists.offsets, key_lists.offsets[0]), values
            )

    return search(keys, F.transform(keys, lambda key: F.xxhash64(key)))


def search_shards(
    shards: Sequence[pa.RecordBatch | None], keys: pa.Array, digests: np.ndarray
) -> pa.Array:
    """Look up each key's value by digest, comparing full keys to resolve hash collisions."""
    value_chunks = [pa.nulls(1, pa.string())]
    value_indices = np.zeros(len(keys), np.int64)
    offset = 1
    shard_ids = digests % len(shards)
    for shard_id, shard in enumerate(shards):
        if shard is None:
            continue
        shard_digests = shard["digest"].to_numpy()
        pending = np.flatnonzero(shard_ids == shard_id)
        rows = np.searchsorted(shard_digests, digests[pending])
        while len(pending):
            digest_matches = (rows < len(shard_digests)) & (
                shard_digests.take(rows, mode="clip") == digests[pending]
            )
            pending = pending[digest_matches]
            rows = rows[digest_matches]
            key_matches = np.asarray(
                pc.equal(shard["key"].take(rows), keys.take(pending))
            )
            value_chunks.append(
                shard["value"].take(rows[key_matches]).cast(pa.string())
            )
            value_indices[pending[key_matches]] = offset + np.arange(
                len(value_chunks[-1])
            )
            pending = pending[~key_matches]
            rows = rows[~key_matches] + 1
            offset = offset + len(value_chunks[-1])
    return pa.concat_arrays(value_chunks).take(value_indices)


def _memory_map_shard(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
