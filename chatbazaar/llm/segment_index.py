"""Partition-based candidate generation for a Jaccard similarity join on shingle sets.

Two similar sets differ in at most H shingles, where H is derived from their sizes. Within a size
band, all sets hash their shingles into the same segments. Each set allocates 0, 1 or 2 units per
segment and more than H in total, so by the pigeonhole principle any similar set differs from it by
less than the allocation in some segment. One unit matches sets with an identical subset in that
segment. A second matches sets that differ by one shingle, using one-deletion neighbourhoods. Units
are allocated to the shortest posting lists, which avoids boilerplate and empty segments.

Neighbourhoods require one index entry per shingle, so they are built only for sets that cannot
avoid long posting lists with single units.

Candidates are returned as *pools* rather than explicit pairs, with columns `pool`, `node` and
`probes`. Within a pool, each probing member is a candidate match for each non-probing member. A
node may have both roles.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(PVLDB 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.llm import blocks
from chatbazaar.llm.frames import settle
from chatbazaar.llm.shingles import ShingleSets, build_hashed_shingle_sets, split_words
from chatbazaar.operators.joins import lookup_join

_ENTRY_SCHEMA = "node long, label long, band int, spare int, segment int, signature long, deleted boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their `width`-word shingle sets have Jaccard similarity >= `threshold`."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self) -> None:
        if not 0.001 <= self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be from 0.001 to 1, and the width positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for comparisons without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def build_subset_probes(
    texts: DataFrame, config: SimilarityConfig, long_list_threshold: int
) -> DataFrame:
    """Select the posting lists that each node probes, allocating at most one unit per segment.

    `texts` must be a materialized table of `node` and `text`, with at least one word per text.
    Returns the `count` of shared posting lists probed by each `node`, grouped by `leader` (the
    list's lowest node) and `is_long` (whether it has more than `long_list_threshold` entries). All
    sets rank lists in the same order, so two similar sets probe at least one list in common.
    """
    entries = _index(texts.withColumn("label", F.col("node")), config, deletions=False)
    posting_stats = entries.groupBy("signature").agg(
        F.count("*").alias("cost"), F.min("node").alias("leader")
    )
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), "signature"
    )
    return settle(
        lookup_join(
            entries,
            settle(posting_stats.filter("cost > 1")),
            "signature",
            spread_by="node",
            how="inner",
        )
        .withColumn("rank", F.row_number().over(cost_desc_window))
        .filter("rank > spare")
        .groupBy(
            "node", "leader", (F.col("cost") > long_list_threshold).alias("is_long")
        )
        .count()
    )


def build_short_list_pools(probes: DataFrame) -> DataFrame:
    """Build pools covering all similar pairs, except where both sets probe a long posting list."""
    both_roles = F.explode(F.lit([True, False])).alias("probes")
    return probes.filter("NOT is_long").select(
        F.xxhash64("leader").alias("pool"), "node", both_roles
    )


def build_neighbourhood_pools(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build pools covering all similar pairs with different labels, using greedy allocation.

    The cost of a posting list counts only the entries that a set still needs to be compared with.
    Lists are pooled by their most frequent `label`, with one pool for probes from that label and
    one for all other probes.
    """
    entries = _filter_cross_label_entries(_index(texts, config, deletions=True))
    is_subset = ~F.col("deleted")
    subset_count = F.col("subsets")
    deletion_count = F.col("deletions")
    first_cost = F.when(is_subset, subset_count).otherwise(0)
    second_cost = F.when(is_subset, deletion_count).otherwise(subset_count)

    def build_unit(
        level: int, priority: Column, cost: Column, match_deleted: Column
    ) -> Column:
        probe = F.struct("pool", "signature", match_deleted.alias("deleted"), "inside")
        probes = F.collect_list(F.when(cost > 0, probe))
        return F.struct(
            priority.alias("cost"), F.lit(level).alias("level"), probes.alias("probes")
        )

    # The second unit requires the first, so it must never rank as the cheaper of the two.
    units = F.array(
        build_unit(1, F.sum(first_cost), first_cost, F.lit(False)),
        build_unit(
            2, F.greatest(F.sum(first_cost), F.sum(second_cost)), second_cost, is_subset
        ),
    )
    ranked_units = F.sort_array(F.flatten(F.collect_list("units")), asc=False)
    allocated_probes = F.slice(
        F.col("units.probes"), F.col("spare") + 1, F.size("units")
    )
    probes = settle(
        entries.repartition("node")
        .groupBy("node", "band", "spare", "segment")
        .agg(units.alias("units"))
        .groupBy("node", "band", "spare")
        .agg(ranked_units.alias("units"))
        .select("node", F.flatten(allocated_probes).alias("probes"))
    )
    probe_keys = settle(
        probes.select(F.inline("probes")).distinct().withColumnRenamed("inside", "own")
    )
    matched_entries = lookup_join(
        entries.drop("pool"),
        probe_keys,
        ["signature", "deleted"],
        spread_by="node",
        how="inner",
    )
    index_side = matched_entries.filter("NOT (inside AND own)").selectExpr(
        "pool", "node", "false AS probes"
    )
    probe_side = probes.selectExpr(
        "explode(array_distinct(probes.pool))", "node", "true"
    )
    return index_side.union(probe_side).distinct()


def _filter_cross_label_entries(entries: DataFrame) -> DataFrame:
    """Keep entries in multi-label posting lists, adding `subsets` and `deletions` match counts."""
    label_counts = entries.groupBy("signature", "label").agg(
        F.count_if(~F.col("deleted")).alias("subsets"),
        F.count_if("deleted").alias("deletions"),
    )
    count_cols = ("subsets", "deletions")
    main_label = F.min(
        F.struct(F.expr("-subsets - deletions"), "label", *count_cols)
    ).alias("main")
    posting_stats = label_counts.groupBy("signature").agg(
        main_label,
        F.count("*").alias("labels"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    cross_label_stats = settle(
        posting_stats.filter("labels > 1 AND subsets > 0").drop("labels")
    )
    is_main_label = F.col("label") == F.col("main.label")
    candidate_counts = {
        name: F.col(name) - F.when(is_main_label, F.col("main")[name]).otherwise(0)
        for name in count_cols
    }
    pool_exprs = {
        "inside": is_main_label,
        "pool": F.xxhash64("main.label", is_main_label),
    }
    matched_entries = lookup_join(
        entries, cross_label_stats, "signature", spread_by="node", how="inner"
    )
    return settle(
        matched_entries.withColumns({**candidate_counts, **pool_exprs}).drop(
            "main", "label"
        )
    )


def _index(texts: DataFrame, config: SimilarityConfig, deletions: bool) -> DataFrame:
    """Build and materialize the inverted index entries for all texts.

    An entry with no matches costs nothing to probe. `spare` is the number of units that a set can
    leave unallocated in a band, so allocation drops that many of the most expensive units.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[block_slice]
                for block_slice in blocks.split_into_blocks(batch["text"])
            ):
                shingle_sets = build_hashed_shingle_sets(
                    split_words(block["text"]), config.width
                )
                yield _build_index_entries(block, shingle_sets, config, deletions)

    return settle(
        texts.select("node", "label", "text").mapInArrow(index_batches, _ENTRY_SCHEMA)
    )


def _build_index_entries(
    batch: pa.RecordBatch,
    shingle_sets: ShingleSets,
    config: SimilarityConfig,
    deletions: bool,
) -> pa.RecordBatch:
    """Build an entry for each segment subset and, optionally, each of its one-deletion variants.

    A signature is the sum of the subset's shingle hashes plus a hash of its band and segment.
    """
    set_ids, band, segment_counts, required_units = _assign_bands(
        shingle_sets.sizes, config
    )
    sizes = shingle_sets.sizes[set_ids]
    tokens = shingle_sets.tokens[
        blocks.concat_ranges(blocks.start_offsets(shingle_sets.sizes)[set_ids], sizes)
    ]
    token_segment = tokens % np.repeat(segment_counts, sizes).astype(np.uint64)
    token_subset = np.repeat(
        blocks.start_offsets(segment_counts), sizes
    ) + token_segment.astype(np.int64)

    set_band_ids = blocks.segment_ids(segment_counts)
    segment = blocks.concat_ranges(0, segment_counts)
    signatures = blocks.mix64((segment << 8 | band[set_band_ids]).astype(np.uint64))
    np.add.at(signatures, token_subset, tokens)
    subset_ids = np.arange(len(signatures))
    if deletions:
        signatures = np.append(signatures, signatures[token_subset] - tokens)
        subset_ids = np.append(subset_ids, token_subset)
    spare_units = (2 if deletions else 1) * segment_counts - required_units
    columns = {
        **{
            name: batch[name].to_numpy()[set_ids][set_band_ids[subset_ids]]
            for name in ("node", "label")
        },
        "band": band.astype(np.int32)[set_band_ids[subset_ids]],
        "spare": spare_units.astype(np.int32)[set_band_ids[subset_ids]],
        "segment": segment.astype(np.int32)[subset_ids],
        "signature": signatures.view(np.int64),
        "deleted": np.arange(len(subset_ids)) >= len(set_band_ids),
    }
    return pa.record_batch(columns)


def _assign_bands(
    sizes: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the set index, band, segment count and required units for each (set, band) pair.

    Two sets are compared in the size band of the larger one. Bands are wide enough that a set is
    assigned only to its own band and that of its largest possible match.
    """
    numerator, denominator = config.ratio
    growth_factor = max(2, math.ceil(denominator / numerator))
    upper_bounds = growth_factor ** np.arange(int(62 / math.log2(growth_factor)))
    max_match_sizes = sizes * denominator // numerator
    own_band = np.searchsorted(upper_bounds, sizes)
    max_band = np.searchsorted(upper_bounds, max_match_sizes)
    set_ids = np.append(np.arange(len(sizes)), np.flatnonzero(max_band > own_band))
    band = np.append(own_band, max_band[max_band > own_band])
    combined_sizes = sizes[set_ids] + np.minimum(
        upper_bounds[band], max_match_sizes[set_ids]
    )
    max_differences = (
        combined_sizes * (denominator - numerator) // (denominator + numerator)
    )
    return (
        set_ids,
        band,
        upper_bounds[band] * (denominator - numerator) // numerator + 1,
        max_differences + 1,
    )
