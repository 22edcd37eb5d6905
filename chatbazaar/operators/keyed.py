"""Operators for tables with one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_ids(df: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Filter by `ids`: either a short list, pushed down to the scan, or a one-column DataFrame."""
    if isinstance(ids, DataFrame):
        return df.join(ids.toDF("id").distinct(), "id", "left_semi")
    return df.filter(F.col("id").isin(list(ids)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row by `order_by`, including its null values.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    `extra_aggs` are additional aggregates over all rows of each key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _latest"
    )
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    return grouped.selectExpr(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge `source` into `target`, updating matched rows and inserting new keys without deletes.

    Columns in `insert_only` keep the value they had when the row was first inserted.
    """
    value_columns = [name for name in target.columns if name not in keys]
    old_df = target.select(*keys, F.struct(*value_columns).alias("_old"))
    new_df = source.select(*keys, F.struct(*value_columns).alias("_new"))
    latest = F.coalesce("_new", "_old")
    original = F.coalesce("_old", "_new")
    merged = {
        name: (original if name in insert_only else latest)[name]
        for name in value_columns
    }
    return (
        old_df.join(new_df, list(keys), "full")
        .withColumns(merged)
        .select(*target.columns)
    )


def with_stored_values(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite values in `df` with those in `stored`, including nulls, where the keys match."""
    stored_row = F.col("_old")
    join_condition = [F.col(key).eqNullSafe(stored_row[key]) for key in keys]
    values = {
        name: F.when(stored_row.isNull(), F.col(name)).otherwise(stored_row[name])
        for name in stored.columns
        if name not in keys
    }
    joined = df.join(stored.select(F.struct("*").alias("_old")), join_condition, "left")
    return joined.withColumns(values).drop("_old")
