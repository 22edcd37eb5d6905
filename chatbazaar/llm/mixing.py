"""Mix sources to target weights using hash-based sampling.

Every document has a sample hash (the `lot` column), a seeded hash of its id. A source meets its
target with zero or more full passes over its documents, plus a partial pass over those whose hash
is below a threshold. The threshold comes from a histogram of tokens by source and hash prefix, in
which only the bucket containing the target is subdivided. Documents are never sorted or grouped by
source, and histograms are aggregated map-side before the shuffle, so one huge source costs no more
than many small ones.

All budgets use the same sample hashes, so each mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import text_or_empty, word_count
from chatbazaar.llm.frames import get_unused_column_names
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize, materialize_and_clean_up

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 12


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weights` round-robin, by code point with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in weights]), rank % len(weights))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    *,
    max_passes: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute `source_size`, `target`, `passes` and `threshold` for each `source` and `budget`.

    A budget is a multiple of the corpus's total `size`, which defaults to word count. It is split
    in proportion to each `source`'s `weight` in `weights`. Targets are capped at `max_passes` times
    the source size, and the excess is redistributed to other sources by weight. Documents are never
    split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources with zero size or no positive weight contribute
    nothing. A null text has size 0. Rows with the same id are all counted and are sampled together,
    as are rows with a null id and the same text.
    """

    def build_plan() -> DataFrame:
        doc_size = (
            word_count(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
        )
        doc_hashes = materialize(
            docs.select(
                _source_join_key(), _sample_hash(F.lit(seed)), doc_size.alias("size")
            )
        )
        sources = doc_hashes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.max("weight").alias("weight")
        )
        targets = materialize(
            _allocate_budgets(
                sources.join(source_weights, "origin", "left"), budgets, max_passes
            )
        )
        return targets.join(
            _find_sampling_thresholds(doc_hashes, targets), ["origin", "budget"], "left"
        ).select(
            "origin.source",
            "budget",
            "source_size",
            "target",
            "passes",
            F.coalesce("threshold", F.lit(0)).alias("threshold"),
            F.lit(seed).alias("seed"),
        )

    return materialize_and_clean_up(docs.sparkSession, build_plan)


def count_copies(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add `source_size`, `target` and `copies`, the number of times a row is sampled for `budget`.

    Rows whose source is missing from the plan get a null size and target, and zero copies.
    """
    key_col, rule_col = get_unused_column_names(docs, "origin", "rule")
    budget_plan = plan.filter(F.col("budget") == budget)
    rules = budget_plan.select(_source_join_key(), F.struct("*")).toDF(
        key_col, rule_col
    )
    joined = lookup_join(
        docs.withColumn(key_col, _source_join_key()), rules, key_col, spread_by="doc_id"
    )
    rule = F.col(rule_col)
    copies = rule["passes"] + (_sample_hash(rule["seed"]) < rule["threshold"]).cast(
        "int"
    )
    plan_columns = {"source_size": rule["source_size"], "target": rule["target"]}
    return joined.withColumns(
        {**plan_columns, "copies": F.coalesce(copies, F.lit(0))}
    ).drop(key_col, rule_col)


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mix for `budget`, emitting each row unchanged as many times as `plan` requires."""
    packed = docs.select(
        "doc_id", fallback_id_text(), "source", F.struct("*").alias("row")
    )
    with_copies = count_copies(packed, plan, budget)
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def fallback_id_text() -> Column:
    """Return `text` as a fallback sampling key when `doc_id` is null, and null otherwise."""
    return F.when(F.col("doc_id").isNull(), F.col("text")).alias("text")


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate each budget in proportion to weight, up to each source's cap.

    Sources reach their cap in order of cap-to-weight ratio. For each source, assuming that exactly
    the preceding sources are capped gives a candidate allocation per unit of weight; the largest
    candidate is the correct rate. Each window partition holds only one row per source.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_passes)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    cumulative_window = budget_window.orderBy(F.try_divide(cap, weight), "origin")
    capped_size = F.sum(cap).over(cumulative_window) - cap
    uncapped_weight = (
        F.sum(weight).over(budget_window)
        - F.sum(weight).over(cumulative_window)
        + weight
    )
    budget_size = F.col("budget") * F.sum("source_size").over(budget_window)
    rounded_target = F.round("target").cast("long")
    return (
        sources.withColumn(
            "budget", F.explode(F.lit(sorted({float(b) for b in budgets})))
        )
        .withColumn("rate", F.try_divide(budget_size - capped_size, uncapped_weight))
        .withColumn("target", F.least(cap, F.max("rate").over(budget_window) * weight))
        .withColumn("rest", rounded_target % F.greatest("source_size", F.lit(1)))
        .withColumn(
            "passes",
            F.floor(
                (rounded_target - F.col("rest")) / F.greatest("source_size", F.lit(1))
            ),
        )
    )


def _find_sampling_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to `rest`."""
    search_ranges = targets.filter("rest > 0").selectExpr(
        "origin", "budget", "rest", "0L AS low", f"{1 << SAMPLE_HASH_BITS} AS high"
    )
    bucket_window = Window.partitionBy("origin", "budget").orderBy("bucket")
    resolved = []
    for shift in reversed(range(0, SAMPLE_HASH_BITS, BITS_PER_LEVEL)):
        boundaries = materialize(
            lookup_join(
                doc_hashes, search_ranges, "origin", spread_by="lot", how="inner"
            )
            .filter("lot BETWEEN low AND high")
            .groupBy(
                "origin", "budget", "rest", F.shiftright("lot", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("low"),
                F.max("lot").alias("high"),
            )
            .withColumn(
                "rest",
                F.col("rest") - F.sum("size").over(bucket_window) + F.col("size"),
            )
            .filter("rest >= 0 AND rest < size")
        )
        resolved.append(boundaries.filter("low = high"))
        search_ranges = boundaries.filter("low < high").drop("bucket", "size")
        if search_ranges.isEmpty():
            break
    return union_by_name(resolved).selectExpr(
        "origin", "budget", "low + int(2 * rest > size) AS threshold"
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to form a null-safe join key."""
    return F.struct("source").alias("origin")


def _sample_hash(seed: Column) -> Column:
    digest = F.xxhash64(F.lit("mix"), seed, "doc_id", fallback_id_text())
    return F.shiftrightunsigned(digest, 64 - SAMPLE_HASH_BITS).alias("lot")
