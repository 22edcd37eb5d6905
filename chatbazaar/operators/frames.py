"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without using Python workers."""
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(v).alias(name) for name, v in values.items())
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the columns of `df`, which may be streaming."""
    null_columns = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in df.dtypes)
    return df.sparkSession.range(1).selectExpr(*null_columns).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `tag_column` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def pad_groups(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Add a null placeholder row per value so that grouping by `column` yields every value."""
    groups = single_row_df(df.sparkSession, values=list(values))
    return union_by_name([df, groups.select(F.explode("values").alias(column))])


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows. Neither may contain duplicates."""
    occurrences = (
        left.unionByName(right).groupBy(*left.columns).agg(F.count("*").alias("_sides"))
    )
    return occurrences.filter(F.col("_sides") == 1).isEmpty()


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, but Spark cannot push a
    filter below the generator that produces the column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    label = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, condition in cases.items():
        label = label.when(condition, name)
    return label.otherwise(default)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in cases.items()))
    )
