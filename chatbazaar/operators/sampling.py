"""Uniform sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.scratch import materialize

_HASH_SPACE_SIZE = 2**64


def uniform_sample(
    df: DataFrame, key: str, size: int, seed: int = 0, estimate: int | None = None
) -> DataFrame:
    """Sample the `size` rows with the lowest hash of the unique `key`, or all rows if fewer exist.

    The sample is independent of row order and partitioning. A hash threshold, which Spark pushes
    below any shuffle in `df`, prefilters to a small multiple of `size` rows and is raised if too
    few remain. Pass an approximate row count as `estimate` to avoid counting `df`.
    """
    hashed = df.withColumn("_draw", F.xxhash64(key, F.lit(seed)))
    oversample_size = 4 * size + 100
    fraction = oversample_size / max(df.count() if estimate is None else estimate, 1)
    while fraction < 1:
        threshold = int(_HASH_SPACE_SIZE * fraction) - _HASH_SPACE_SIZE // 2
        candidates = materialize(hashed.filter(F.col("_draw") < threshold))
        num_candidates = candidates.count()
        if num_candidates >= size:
            hashed = candidates
            break
        fraction *= oversample_size / max(num_candidates, 1)
    return hashed.orderBy("_draw", key).limit(size).drop("_draw")
