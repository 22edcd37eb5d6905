"""Cheap predicates that prune most rows of a large table before joining it to a smaller one."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.operators.joins import estimate_size_bytes

# Bloom filter size limits in 64-bit words; the maximum is 32 MB.
MIN_WORDS, MAX_WORDS = 1 << 10, 1 << 22
MAX_RANGES = 32

_BITS_PER_KEY = 3


def bloom_filter_predicate(keys_df: DataFrame, *keys: Column | str) -> Column:
    """Build a Bloom filter predicate testing if `keys` are in `keys_df`, with rare false positives.

    Key types must match on both sides. The filter size is capped, so the false positive rate
    rises once `keys_df` exceeds a few tens of millions of rows.
    """
    num_words = min(max(estimate_size_bytes(keys_df) // 8, MIN_WORDS), MAX_WORDS)

    def hash_to_word_and_mask(*columns: Column | str) -> tuple[Column, Column]:
        digest = F.xxhash64(*columns)
        one = F.lit(1).cast("bigint")
        shifts = (
            F.shiftrightunsigned(digest, 58 - 6 * n).cast("int")
            for n in range(_BITS_PER_KEY)
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, shift) for shift in shifts),
        )
        return F.pmod(digest, F.lit(num_words)).cast("int").alias("word"), mask.alias(
            "bits"
        )

    zero_words = keys_df.sparkSession.range(0, num_words, 1, 1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    masks_by_word = (
        keys_df.select(*hash_to_word_and_mask(*keys_df.columns))
        .union(zero_words)
        .groupBy("word")
    )
    words = masks_by_word.agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = hash_to_word_and_mask(*keys)
    return F.get(bitmap, word_index).bitwiseAND(mask) == mask


def key_range_predicate(keys_df: DataFrame, *keys: str) -> Column:
    """Build a range predicate that covers all keys in `keys_df` and enables Parquet data skipping.

    It lists a few ranges of the last key per value of the leading keys, which must have low
    cardinality. Keys are bucketed by prefix: numbers by the thousand, strings by all but their last
    two characters. If that yields too many ranges, it falls back to one min-max range per group.
    """
    *leading_keys, last_key = keys
    key = F.col(last_key)
    key_str = key.cast("string")
    prefix = F.left(
        key_str,
        F.length(key_str) - (3 if (last_key, "bigint") in keys_df.dtypes else 2),
    )
    for bucket_by in ([prefix], []):
        bounds_df = (
            keys_df.dropna(subset=last_key)
            .groupBy(*leading_keys, *bucket_by)
            .agg(F.min(key), F.max(key))
        )
        bounds = bounds_df.take(MAX_RANGES + 1)
        if len(bounds) <= MAX_RANGES:
            predicates = (
                reduce(
                    and_,
                    (F.col(k).eqNullSafe(row[k]) for k in leading_keys),
                    key.between(*row[-2:]),
                )
                for row in bounds
            )
            return reduce(or_, predicates, key.isNull())
    return F.lit(True)
