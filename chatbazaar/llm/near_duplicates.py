"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

1. Identical texts are deduplicated into one *node*, identified by their lowest id.
2. Texts with too many unshared shingles to reach the threshold are pruned before indexing.
3. `segment_index` assigns the rest to candidate pools, such that any two similar sets share a pool.
4. Pools are split into tiles of bounded size, in which the exact shingle sets are compared.

Grouping only needs enough edges to connect each component, so a tile returns a spanning forest.
Sets in long posting lists are first compared with the leaders of those lists, which connects each
cluster of near duplicates. The exact search that follows for those sets only compares across
components. The cost of a large cluster is therefore linear rather than quadratic in its size, and
no edge that would merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm import blocks
from chatbazaar.llm.expressions import text_or_empty
from chatbazaar.llm.frames import join_findings, settle, get_unused_column_names
from chatbazaar.llm.segment_index import (
    SimilarityConfig,
    build_neighbourhood_pools,
    build_short_list_pools,
    build_subset_probes,
)
from chatbazaar.llm.shingles import (
    ShingleSets,
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    split_words,
)
from chatbazaar.operators.components import connected_components
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import top_n_per_group
from chatbazaar.scratch import materialize_and_clean_up

# Step 2 samples this multiple of the maximum fraction of unshared shingles that a match can have.
PREFILTER_MARGIN = 1.5
# Use several pivots so that a cluster is not split by which of its members lead the posting lists.
PIVOTS_PER_SET = 3

_TOKENS_PER_PRODUCT = 8_192
_EDGES_PER_BATCH = 10_000


class PartitionLimits(NamedTuple):
    """Limits for partitioning the work, which never affect results. Tile limits apply per side."""

    long_list: int = 16
    tile_texts: int = 256
    tile_shingles: int = 300_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: PartitionLimits = PartitionLimits(),
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the lowest id in its group.

    A text that is null or has no words matches nothing, not even an identical text. Each id is one
    document, and `n_rows` counts its input rows. If an id has different texts, the one with the
    lowest SHA-256 digest is used. Rows with a null id are excluded.
    """

    def build_groups() -> DataFrame:
        doc_nodes, texts = _assign_nodes(docs, similarity)
        components = _find_connected_components(texts, similarity, limits)
        return lookup_join(doc_nodes, components, "node", spread_by="doc_id").select(
            "doc_id",
            "n_shingles",
            F.coalesce("label", "node").alias("component_id"),
            "n_rows",
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row of `docs` per group (the lowest id), plus all rows with a null id."""
    (join_key,) = get_unused_column_names(docs, "other")

    def join_groups(condition: str, how: str) -> DataFrame:
        ids = groups.filter(condition).select(F.col("doc_id").alias(join_key))
        return join_findings(docs, F.col("doc_id").cast("long"), settle(ids), how)

    unique_docs = join_groups("doc_id != component_id OR n_rows > 1", "left_anti")
    is_repeated = "doc_id = component_id AND n_rows > 1"
    if groups.filter(is_repeated).isEmpty():
        return unique_docs
    rows = join_groups(is_repeated, "inner").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        F.min_by("row", _text_digest()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: PartitionLimits = PartitionLimits(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the document-to-node mapping.

    Each pair has nodes `a` < `b` and the sizes of their `intersection` and `union`. The mapping has
    `doc_id`, `n_shingles` and `node`, with documents handled as in `find_near_duplicate_groups`.
    The number of pairs is quadratic in cluster size, so prefer groups where they are sufficient.
    """

    def extract_pairs(
        nodes: np.ndarray, linked: np.ndarray, *sizes: np.ndarray
    ) -> list[np.ndarray]:
        a, b = np.nonzero(linked & (nodes[:, None] < nodes))
        return [nodes[a], nodes[b], *(size[a, b] for size in sizes)]

    doc_nodes, texts = _assign_nodes(docs, similarity)
    probes = build_subset_probes(texts, similarity, limits.long_list)
    pools = build_short_list_pools(probes).union(
        build_neighbourhood_pools(_filter_long_list_texts(texts, probes), similarity)
    )
    names = ["a", "b", "intersection", "union"]
    pairs = _verify(
        _split_into_tiles(pools, texts, limits), texts, similarity, extract_pairs, names
    )
    return pairs.distinct(), doc_nodes.select("doc_id", "n_shingles", "node")


def _assign_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `node` and `n_shingles`, and the `text` of each candidate node.

    No edges are known yet, so each candidate's component `label` starts as its own node id.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    digest = _text_digest().alias("digest")

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        words = (split_words(texts[block]) for block in blocks.split_into_blocks(texts))
        return pa.array(
            np.concatenate(
                [build_hashed_shingle_sets(w, similarity.width).sizes for w in words]
            )
        )

    doc_stats = settle(
        rows.select(
            "doc_id",
            F.struct(digest, count_shingles("text").alias("n_shingles")).alias("own"),
        )
        .groupBy("doc_id")
        .agg(F.min("own").alias("own"), F.count("*").alias("n_rows"))
        .select("doc_id", "own.*", "n_rows")
    )
    digest_nodes = (
        doc_stats.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    with_nodes = lookup_join(doc_stats, digest_nodes, "digest", spread_by="doc_id")
    doc_nodes = settle(with_nodes.withColumn("node", F.coalesce("node", "doc_id")))

    numerator, denominator = similarity.ratio
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    candidates = settle(
        doc_nodes.filter("node = doc_id AND n_shingles > 0")
        .join(_count_unshared_shingles(rows, similarity), "doc_id", "left")
        .filter(
            (F.col("n_rows") > 1)
            | (denominator * max_overlap >= numerator * F.col("n_shingles"))
        )
        .select("node", "digest", "n_shingles")
    )
    candidate_rows = join_findings(rows, F.col("doc_id"), candidates, "inner")
    canonical_rows = candidate_rows.filter(F.col("digest") == _text_digest()).distinct()
    texts = canonical_rows.selectExpr("doc_id AS node", "n_shingles", "text")
    return doc_nodes.drop("digest"), settle(texts).withColumn("label", F.col("node"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _count_unshared_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count unshared (`private`) shingles per `doc_id` in one hash range, giving a lower bound."""
    sample_fraction = min(PREFILTER_MARGIN * max(1 - similarity.threshold, 0.05), 1)
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def sample_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.split_into_blocks(batch["text"]):
                tokens, sizes = build_hashed_shingle_sets(
                    split_words(batch["text"][block]), similarity.width
                )
                ids = np.repeat(batch["doc_id"][block].to_numpy(), sizes)
                is_sampled = tokens <= max_hash
                yield pa.record_batch(
                    {
                        "doc_id": ids[is_sampled],
                        "token": tokens[is_sampled].view(np.int64),
                    }
                )

    tokens = docs.mapInArrow(sample_shingles, "doc_id bigint, token bigint").groupBy(
        "token"
    )
    token_counts = tokens.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    return (
        token_counts.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _find_connected_components(
    texts: DataFrame, similarity: SimilarityConfig, limits: PartitionLimits
) -> DataFrame:
    """Return each `node` of `texts` with its `label`, the lowest node in its component."""

    def find_spanning_edges(pools: DataFrame, labelled_texts: DataFrame) -> DataFrame:
        tiles = _split_into_tiles(pools, labelled_texts, limits)
        return settle(
            _verify(
                tiles, labelled_texts, similarity, _build_spanning_forest, ["a", "b"]
            )
        )

    def label_components(edges: DataFrame) -> DataFrame:
        components = connected_components(texts.select("node"), edges)
        return settle(components.selectExpr("node", "component_id AS label"))

    probes = build_subset_probes(texts, similarity, limits.long_list)
    labels = label_components(
        find_spanning_edges(
            build_short_list_pools(probes).union(_build_pivot_pools(probes)), texts
        )
    )
    long_list_texts = settle(
        _filter_long_list_texts(texts, probes).drop("label").join(labels, "node")
    )
    if long_list_texts.isEmpty():
        return labels
    cross_edges = find_spanning_edges(
        build_neighbourhood_pools(long_list_texts, similarity), long_list_texts
    )
    return (
        labels if cross_edges.isEmpty() else label_components(cross_edges.union(labels))
    )


def _filter_long_list_texts(texts: DataFrame, probes: DataFrame) -> DataFrame:
    return texts.join(probes.filter("is_long"), "node", "left_semi")


def _build_pivot_pools(probes: DataFrame) -> DataFrame:
    """Build pools that pair each set with the most frequent leaders of its long posting lists."""
    order = [F.desc("count"), "leader"]
    pivots = top_n_per_group(probes.filter("is_long"), ["node"], order, PIVOTS_PER_SET)
    members = pivots.selectExpr(
        "xxhash64(leader, is_long) AS pool", "node", "false AS probes"
    )
    leaders = pivots.selectExpr(
        "xxhash64(leader, is_long)", "leader", "true"
    ).distinct()
    return members.union(leaders)


def _split_into_tiles(
    pools: DataFrame, texts: DataFrame, limits: PartitionLimits
) -> DataFrame:
    """Bucket both sides of each pool and form a `tile` from every pair of opposite buckets."""
    members = settle(pools.join(texts.select("node", "n_shingles"), "node"))

    def count_buckets(side: Column) -> Column:
        count = F.count_if(side)
        shingles = F.sum(F.when(side, F.col("n_shingles")))
        load = F.greatest(count / limits.tile_texts, shingles / limits.tile_shingles)
        return F.least(F.ceil(load), count)

    is_probe = F.col("probes")
    grid_shapes = members.groupBy("pool").agg(
        count_buckets(is_probe).alias("rows"), count_buckets(~is_probe).alias("columns")
    )
    bucket = F.pmod(F.xxhash64("node", "pool"), F.expr("if(probes, rows, columns)"))
    opposite_bucket = F.explode(F.expr("sequence(0L, if(probes, columns, rows) - 1)"))
    return (
        lookup_join(members, grid_shapes, "pool", spread_by="node", how="inner")
        .select(
            "pool",
            "node",
            "probes",
            bucket.alias("own"),
            opposite_bucket.alias("other"),
        )
        .selectExpr(
            "xxhash64(pool, if(probes, array(own, other), array(other, own))) tile",
            "node",
        )
        .repartition("node")
        .distinct()
    )


def _verify(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    report: Callable,
    names: list[str],
) -> DataFrame:
    """Compare the texts within each `tile` and call `report` to build the integer output columns.

    `report` receives the node labels and square matrices of adjacency, intersection sizes and
    union sizes.
    """
    numerator, denominator = similarity.ratio

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, count = [], 0
        for _, runs in groupby(
            blocks.iter_runs_by_key(batches, "tile"), key=itemgetter(0)
        ):
            tile = pa.concat_batches([rows for _, rows in runs])
            sets = build_exact_shingle_sets(split_words(tile["text"]), similarity.width)
            intersection = _compute_intersection_sizes(sets)
            union = sets.sizes[:, None] + sets.sizes - intersection
            linked = denominator * intersection >= numerator * union
            results.append(
                report(tile["label"].to_numpy(), linked, intersection, union)
            )
            count += len(results[-1][0]) + 1
            if count >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(map(np.concatenate, zip(*results))), names)
                results, count = [], 0
        if results:
            yield pa.record_batch(list(map(np.concatenate, zip(*results))), names)

    tile_texts = tiles.join(texts, "node").select("tile", "label", "text")
    # Set the partition count explicitly: duplicates compress so well that Spark would otherwise
    # coalesce compute-heavy partitions based on their byte size.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tile_texts.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return partitioned.mapInArrow(
        verify_partition, ", ".join(f"`{name}` bigint" for name in names)
    )


def _compute_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    is_shared = np.bincount(sets.tokens) > 1
    mask = is_shared[sets.tokens]
    rows = blocks.segment_ids(sets.sizes)[mask]
    columns = (np.cumsum(is_shared) - 1)[sets.tokens[mask]]
    intersections = np.zeros((len(sets.sizes),) * 2, np.int64)
    width = np.count_nonzero(is_shared)
    for start in range(0, width, _TOKENS_PER_PRODUCT):
        incidence = np.zeros(
            (len(intersections), min(width - start, _TOKENS_PER_PRODUCT)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sets.sizes)
    return intersections


def _build_spanning_forest(
    labels: np.ndarray, linked: np.ndarray, *_: np.ndarray
) -> list[np.ndarray]:
    """Return edges from each label to the lowest one reachable in its tile, omitting self-loops."""
    min_labels, propagated = None, labels
    while not np.array_equal(min_labels, propagated):
        min_labels = propagated
        propagated = np.where(linked, propagated, propagated[:, None]).min(axis=1)
    return [labels[labels != min_labels], min_labels[labels != min_labels]]
