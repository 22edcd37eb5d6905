"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages preserve the document schema except the last, which adds `shard` and `slot`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.llm import (
    decontamination,
    divergence,
    mixing,
    near_duplicates,
    sharding,
)
from chatbazaar.llm.corpus import read_table
from chatbazaar.llm.frames import settle
from chatbazaar.llm.queries import MIX_BUDGET, NUM_SHARDS, SOURCE_WEIGHT_CYCLE


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or far from every language's reference distribution."""
    return divergence.drop_low_quality(docs, divergence.fit_reference_table(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Texts with no words and rows with a null id are not grouped and are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.find_near_duplicate_groups(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts never match."""
    contamination_df = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Null counts as a source."""
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), [MIX_BUDGET]
    )
    return mixing.sample_mix(docs, plan, MIX_BUDGET)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in shards of nearly equal byte size."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage.

    An empty input, or a stage that drops every row, yields an empty result with the same columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
