"""Row numbers, running sums and lag values within groups of any size.

A plain window processes an entire group, or an entire table, in one task. These operators range
partition on the group and sort keys, producing evenly sized partitions ("slices") regardless of
skew. Slices are processed independently, and only groups that span a slice boundary need carry-over
values. Each slice has at most one such group at either end, so there are at most two carry-over
values per slice, few enough to broadcast.

`order_by` must uniquely order the rows of each group, or results are nondeterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import ceil_div, or_zero
from chatbazaar.scratch import materialize

Order = Sequence[Column | str]

_HELPER_COLUMNS = ("_slice", "_row", "_piece", "_before", "_total", "_carried")


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `position`. Each task emits at most `n` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based `position`.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so even a large group
    shuffles at most `n` rows per input task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def collect_by_position(value: Column | str) -> Column:
    """Collect the values of a bounded group, such as a page, into an array sorted by `position`."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
        "value"
    ]


def with_row_numbers(
    df: DataFrame, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the group size as `total`."""
    if keys:
        return running_sum(df, keys, order_by, F.lit(1), "position")
    sliced = _sort_into_slices(df, order_by)
    # Safe to collect: one row per slice, bounded by the number of shuffle partitions.
    slice_stats = sliced.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    offsets, total = {}, 0
    for slice_id, first_row, size in sorted(slice_stats):
        offsets[slice_id] = total + 1 - first_row
        total += size
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    position = F.col("_row") + F.expr(f"array({offsets_sql})[_slice]")
    position_columns = {"position": position, "total": F.lit(total).cast("bigint")}
    return sliced.withColumns(position_columns).drop(*_HELPER_COLUMNS)


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add the inclusive running sum of `value` as `name`, and the group's `total`."""
    return _running_sum_by_slice(df, keys, order_by, value, name).drop(*_HELPER_COLUMNS)


def collect_pages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_column: str,
    page_size: int,
) -> DataFrame:
    """Return one row per group and `page`, with the group's `total` and page values as `entries`.

    Each page is aggregated in the task that numbered its rows. Only the few pages that span slices
    are shuffled again to be merged. The page data is materialized, so the result is cheap to reuse.
    """
    numbered = _running_sum_by_slice(df, keys, order_by, F.lit(1), "position")
    page_key = [*keys, "page", "total"]
    expected_size = F.least(
        F.col("total") - (F.col("page") - 1) * page_size, F.lit(page_size)
    )
    page_parts = materialize(
        numbered.withColumn("page", ceil_div(F.col("position"), page_size))
        .groupBy("_slice", *page_key)
        .agg(
            F.min("position").alias("position"),
            collect_by_position(value_column).alias("entries"),
        )
        .withColumn("is_whole", F.size("entries") == expected_size),
        partition_by="is_whole",
    )
    partial_pages = page_parts.filter("NOT is_whole").groupBy(*page_key)
    merged_pages = partial_pages.agg(F.flatten(collect_by_position("entries")))
    return (
        page_parts.filter("is_whole").select(*page_key, "entries").union(merged_pages)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`; null for a group's first row."""
    sliced = _sort_into_slices(df, [*keys, *order_by])
    values = F.struct(*columns)
    boundary_values = (
        sliced.groupBy("_slice", *keys)
        .agg(*(F.max_by(name, "_row").alias(name) for name in columns))
        .withColumn(
            "_carried", F.lag(values).over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter(F.col("_carried").isNotNull())
        .select(_group_slice_key(keys), "_carried")
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_row")
    return (
        _partition_by_slice(sliced)
        .withColumn("previous", F.lag(values).over(slice_window))
        .select("*", _group_slice_key(keys))
        .join(F.broadcast(boundary_values), "_piece", "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop(*_HELPER_COLUMNS)
    )


def quantiles(
    value_column: str, cumulative_column: str, fractions: Mapping[str, tuple[int, int]]
) -> list[Column]:
    """Build aggregates for exact quantiles of a histogram with cumulative counts and a `total`.

    The quantile (p, q) is the value at rank ceil(total * p / q) in ascending order.
    """
    ranks = {
        name: ceil_div(F.col("total") * p, q) for name, (p, q) in fractions.items()
    }
    return [
        F.min(F.when(F.col(cumulative_column) >= rank, F.col(value_column))).alias(name)
        for name, rank in ranks.items()
    ]


def _running_sum_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Compute `running_sum`, keeping the `_slice` column and its partitioning."""
    sliced = _sort_into_slices(df, [*keys, *order_by])
    partial_sums = sliced.groupBy("_slice", *keys).agg(F.sum(value).alias("_sum"))
    offsets = (
        _with_slice_offsets(partial_sums, keys)
        .filter(F.col("_pieces") > 1)
        .select(_group_slice_key(keys), "_before", "_total")
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_row")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _partition_by_slice(sliced)
        .withColumns(
            {
                name: F.sum(value).over(running_window),
                "total": F.sum(value).over(full_window),
            }
        )
        .select("*", _group_slice_key(keys))
        .join(F.broadcast(offsets), "_piece", "left")
        .withColumn(name, F.col(name) + or_zero("_before"))
        .withColumn("total", F.coalesce("_total", "total"))
    )


def _sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range partition and sort, adding the partition id `_slice` and a consecutive `_row` in it.

    Range boundaries are sampled and vary between evaluations, so the result is materialized
    before it is reused.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _partition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice (one file) in its own partition, avoiding hash partitioning collisions."""
    return sliced.repartitionById(max(len(sliced.inputFiles()), 1), "_slice")


def _group_slice_key(keys: Sequence[str]) -> Column:
    """Build the join key for a group within a slice, as a struct so that null keys still match."""
    return F.struct("_slice", *keys).alias("_piece")


def _with_slice_offsets(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's sum over preceding slices, its overall total and its slice count."""
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_sums.withColumns(
        {
            "_before": F.sum("_sum").over(preceding_window),
            "_total": F.sum("_sum").over(full_window),
            "_pieces": F.count("*").over(full_window),
        }
    )
