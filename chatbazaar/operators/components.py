"""Connected components by iterative graph contraction.

In each iteration, every task first contracts its own edges into star graphs, which preserves
connectivity and collapses long local paths. Then every node merges into the neighbour with the
lowest hash. Reseeding the hash each iteration shrinks the graph by a constant factor regardless of
topology, so the iteration count is logarithmic in graph size and independent of diameter. Once the
remaining edges fit in one task, the resulting stars are the components.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join, chain_lookup_joins
from chatbazaar.scratch import materialize

# Approximate number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_TASK = 1_000_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component_id` (the minimum node id) and `component_size`.

    `nodes` has one column and `edges` has two, all 64-bit ids. Edges are undirected.
    """
    edges = edges.toDF("a", "b")
    label_maps: list[DataFrame] = []
    while True:
        edges = materialize(edges.filter("a != b").distinct())
        num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        stars = materialize(
            _contract_local_components(
                edges.coalesce(num_tasks), edges_per_task, seed=len(label_maps)
            )
        )
        if num_tasks == 1:
            label_maps.append(stars.toDF("node", "label"))
            break
        label_map = materialize(_min_neighbour_labels(stars, seed=len(label_maps)))
        label_maps.append(label_map)
        lookups = [
            (endpoint, label_map.toDF(endpoint, f"new_{endpoint}")) for endpoint in "ab"
        ]
        edges = chain_lookup_joins(stars, lookups, spread_by=["a", "b"]).selectExpr(
            "new_a a", "new_b b"
        )

    labels = None
    for label_map in reversed(
        [nodes.toDF("node").withColumn("label", F.col("node")), *label_maps]
    ):
        labels = (
            label_map
            if labels is None
            else materialize(_compose_labels(label_map, labels))
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label", spread_by="node").drop("label")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    pairs = (
        edges.selectExpr(f"{x} AS node", f"{y} AS other") for x in "ab" for y in "ab"
    )
    min_neighbour = F.min_by("other", F.xxhash64("other", F.lit(seed)))
    return union_by_name(pairs).groupBy("node").agg(min_neighbour.alias("label"))


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each label through `next_labels`, leaving unmatched labels unchanged."""
    joined = lookup_join(
        labels, next_labels.toDF("label", "merged_into"), "label", spread_by="node"
    )
    return joined.select("node", F.coalesce("merged_into", "label").alias("label"))


def _contract_local_components(
    edges: DataFrame, chunk_size: int, seed: int
) -> DataFrame:
    # Nested so that they are pickled by value and workers need not import this package.
    def iter_chunks(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield chunk
                chunk = []
        if chunk:
            yield chunk

    def contract_partition(batches):
        for chunk in iter_chunks(batches):
            table = pa.Table.from_batches(chunk)
            ids, hashes = (
                np.concatenate([table[name].to_numpy() for name in names])
                for names in (("a", "b"), ("hash_a", "hash_b"))
            )
            nodes, first_idx, inverse_idx = np.unique(
                ids, return_index=True, return_inverse=True
            )
            hash_order = np.argsort(hashes[first_idx])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[inverse_idx].reshape(2, -1)
            parent = np.arange(len(nodes))
            while not np.array_equal(*(roots := parent[endpoints])):
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
            is_leaf = nodes != nodes[parent]
            yield pa.record_batch(
                [nodes[is_leaf], nodes[parent][is_leaf]], names=["a", "b"]
            )

    hashed = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    return hashed.mapInArrow(contract_partition, "a bigint, b bigint")
