"""DataFrame helpers for adding columns, joining and materializing the results of large shuffles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.operators.frames import with_pushdown_barrier
from chatbazaar.operators.joins import can_broadcast, lookup_join
from chatbazaar.operators.sieve import bloom_filter_predicate
from chatbazaar.scratch import materialize
from chatbazaar.session import overridden

MAX_BROADCAST_BYTES = 128 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, preventing downstream filters from re-evaluating them."""
    (struct_col,) = get_unused_column_names(df, "packed")
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    unpacked = {name: F.col(struct_col)[name] for name in columns}
    return (
        with_pushdown_barrier(df, struct_col, values)
        .withColumns(unpacked)
        .drop(struct_col)
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files.

    Uses small Arrow batches during the write to bound Python worker memory.
    """
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to sparse, materialized `findings`, whose first column matches `join_key`.

    If the findings are too large to broadcast, a Bloom filter on their keys lets unmatched rows
    skip the shuffle. `how` is 'inner', 'left' or 'left_anti'. The findings' key column is dropped.
    """
    key_col = findings.columns[0]
    if can_broadcast(findings):
        return docs.join(findings, join_key == F.col(key_col), how).drop(key_col)
    might_match = bloom_filter_predicate(findings.select(key_col), join_key)
    joined = (
        docs.filter(might_match)
        .join(findings, join_key == F.col(key_col), how)
        .drop(key_col)
    )
    null_columns = (F.lit(None) for _ in joined.columns[len(docs.columns) :])
    return (
        joined
        if how == "inner"
        else joined.union(docs.filter(~might_match).select("*", *null_columns))
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: list[str],
    max_broadcast_bytes: int,
) -> DataFrame:
    """Left-join a large `df` to a materialized `lookup_df` with few rows per key.

    The lookup table is broadcast if its estimated size is within `max_broadcast_bytes`. Otherwise
    both sides are shuffled, with hot keys salted.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), on, "left")
    return lookup_join(df, lookup_df, on, spread_by=salt_cols)
