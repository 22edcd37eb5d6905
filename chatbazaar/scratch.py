"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, truncate the lineage of iterative jobs and give the
optimizer accurate size statistics. They are stored in a per-application subdirectory of
`spark.checkpoint.dir` that is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.files import TemporaryFolder
from chatbazaar.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back, so they are computed only once.

    `reader` is the session used for the read. It defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, invalidating any DataFrames that read them."""
    folder = TemporaryFolder(spark, application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory."""
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, shared_dir, "chatbazaar"
        ).path
    return _application_folders[cache_key]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which outlives the application."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
