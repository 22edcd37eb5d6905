"""Approximate metrics from bounded-size sketches, for when exact results need too costly a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.rules import DEFAULT_CURRENCY
from chatbazaar.functions.times import utc_date

# 2^14 registers: at most about 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. At low cardinality it stays sparse and nearly exact."""
    return F.hll_sketch_agg(column, SKETCH_PRECISION)


def build_daily_activity_sketches(messages: DataFrame) -> DataFrame:
    """Build sender and chat sketches per day. Duplicate rows do not affect the result."""
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy(utc_date("sent_at").alias("date"))
        .agg(
            build_hll_sketch("sender_id").alias("senders"),
            build_hll_sketch("chat_id").alias("chats"),
        )
    )


def merge_existing_sketches(
    sketches: DataFrame, existing_sketches: DataFrame
) -> DataFrame:
    """Return the dates in `sketches`, each merged with any existing sketches for that date."""
    combined = sketches.unionByName(
        existing_sketches.join(sketches, "date", "left_semi")
    )
    union_aggs = (F.hll_union_agg(name).alias(name) for name in ("senders", "chats"))
    return combined.groupBy("date").agg(*union_aggs)


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders and chats per day, per month and overall from daily sketches."""
    day = F.col("date").cast("string")
    periods = {
        "day": day,
        "month": F.regexp_replace(day, r"-\d\d\z", ""),
        "all": F.lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["senders", "chats"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("unique_users"),
            F.hll_sketch_estimate(F.hll_union_agg("chats")).alias("unique_chats"),
        )
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price quantiles per category and currency. Count, min and max are exact."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        listings.filter(F.col("category_id").isNotNull() & (F.col("price") > 0))
        .groupBy(
            "category_id",
            F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        )
        .agg(
            F.count("*").alias("n_items"),
            F.min("price").alias("min_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )
