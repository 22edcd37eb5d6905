"""Read-only queries on a store or the operational tables, given a directory or a JDBC URL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.analytics.overview import BOARDS, leaderboards, table_counts
from chatbazaar.schemas import OPERATIONAL_TABLES
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import open_store


def list_tables(spark: SparkSession, store: str) -> DataFrame:
    """List the tables in a store with their row counts."""
    return table_counts(_read_all_tables(spark, store))


def preview_table(
    spark: SparkSession, store: str, table: str, n: int = 10
) -> DataFrame:
    """Return the first `n` rows of a stored table, ordered by its first column."""
    df = open_store(spark, store).read(table)
    return df.orderBy(df.columns[0]).limit(n)


def stored_leaderboards(spark: SparkSession, store: str) -> DataFrame:
    """Build the dashboard leaderboards from a store's analytic tables."""
    source = open_store(spark, store)
    return leaderboards(
        {board.table: source.read(board.table) for board in BOARDS.values()}
    )


def query_store(spark: SparkSession, store: str, sql: str) -> DataFrame:
    """Run Spark SQL with each table in a store registered as a temp view of the same name."""
    return _run_sql(spark, _read_all_tables(spark, store), sql)


def query_tables(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL with the eight raw operational tables as temp views of the same names."""
    tables = open_tables(spark, data_dir)
    return _run_sql(
        spark, {name: tables.read(t) for name, t in OPERATIONAL_TABLES.items()}, sql
    )


def _run_sql(
    spark: SparkSession, views: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _read_all_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    source = open_store(spark, store)
    if not source.tables():
        raise LookupError("the store has no tables")
    return {name: source.read(name) for name in source.tables()}
