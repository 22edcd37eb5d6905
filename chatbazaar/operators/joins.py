"""Many-to-one joins that keep partitions balanced under key skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_KEY_ROWS = 1_000
# Each salt bucket of a hot key holds at most this fraction of the average rows per task.
TASK_FRACTION_PER_SALT = 1 / 8
PROFILE_FRACTION = 0.01


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    If `lookup` fits the broadcast threshold, it is broadcast. If `rows` fits, it is too small to
    overload a task. Otherwise hot keys are salted with a hash of the `spread_by` columns, and only
    the lookup rows for those keys are replicated. Hot keys are detected in `profile`, a cheaper
    DataFrame with the same key distribution, if provided. `how` is 'inner', 'left', 'left_semi' or
    'left_anti'.

    Duplicate rows get the same salt and compress too well for Spark's adaptive skew join to detect.
    Aggregate them first, or pass an empty `spread_by` to salt by input partition id.

    Broadcast data passes through the driver and is far larger than its file-based size estimate.
    Disable `broadcast` when `lookup` has about as many rows as `rows`, where it saves little.
    """
    keys = _as_column_list(on)
    if broadcast and can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    profile = rows if profile is None else profile
    if not can_broadcast(profile):
        num_salts = salts_per_key(profile, keys)
        rows = _with_salt(rows, spread_by, num_salts)
        lookup = _replicate_per_salt(lookup, num_salts)
        keys = [*keys, "_salt"]
    return rows.join(lookup if broadcast else lookup.hint("merge"), keys, how).drop(
        "_salt"
    )


def chain_lookup_joins(
    rows: DataFrame,
    lookups: Sequence[tuple[str, DataFrame]],
    *,
    spread_by: str | Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Apply `lookup_join` for each (join key, lookup table) pair in order."""
    joined = rows
    profile = rows if profile is None else profile
    for key, lookup in lookups:
        joined = lookup_join(
            joined,
            lookup,
            key,
            spread_by=spread_by,
            how=how,
            profile=profile,
            broadcast=broadcast,
        )
    return joined


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins `rows` to a lookup table, for use in a loop.

    If `rows` is large, it is salted, shuffled and sorted once and then cached, so each iteration
    shuffles only its lookup table. Pass materialized `rows` so lost cache blocks can be recomputed.
    """
    if can_broadcast(rows):
        yield lambda lookup: rows.join(lookup, on)
        return
    keys = [on, "_salt"]
    num_salts = salts_per_key(rows, [on])
    salted = (
        _with_salt(rows, spread_by, num_salts)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield lambda lookup: salted.join(
            _replicate_per_salt(lookup, num_salts), keys
        ).drop("_salt")
    finally:
        salted.unpersist()


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, using null-safe equality."""
    return _null_safe_join(
        rows,
        other.select(*_as_column_list(on)).distinct(),
        _as_column_list(on),
        "left_semi",
    )


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is absent from `other`, which should have few rows per key."""
    return _null_safe_join(rows, other, _as_column_list(on), "left_anti")


def salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: scaled by frequency for hot keys, otherwise one.

    A key is hot if it has at least half the average rows per task, so there are at most two per
    shuffle partition. Key frequencies are sampled, which affects partitioning but never the result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sampled_counts = (
        rows.selectExpr(f"{hash_expr} AS key")
        .sample(PROFILE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .filter(F.col("count") >= MIN_HOT_KEY_ROWS * PROFILE_FRACTION)
    )
    counts = dict(sampled_counts.orderBy(F.desc("count")).take(2 * num_partitions + 1))
    rows_per_task = counts.pop(None, 0) / num_partitions
    keys_by_num_salts = defaultdict(list)
    for key, count in counts.items():
        if count >= rows_per_task / 2:
            keys_by_num_salts[
                2
                ** math.ceil(math.log2(count / rows_per_task / TASK_FRACTION_PER_SALT))
            ].append(f"{key}L")
    num_salts_exprs = (
        f"if({hash_expr} IN ({', '.join(hot_keys)}), {n}, 1)"
        for n, hot_keys in keys_by_num_salts.items()
    )
    return F.array_max(F.array(F.lit(1), *map(F.expr, num_salts_exprs)))


def _with_salt(
    rows: DataFrame, spread_by: str | Sequence[str], num_salts: Column
) -> DataFrame:
    salt_source = (
        F.hash(*_as_column_list(spread_by)) if spread_by else F.spark_partition_id()
    )
    return rows.withColumn("_salt", F.pmod(salt_source, num_salts))


def _replicate_per_salt(lookup: DataFrame, num_salts: Column) -> DataFrame:
    return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
    return rows.join(
        other_keys,
        F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys)),
        how,
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
