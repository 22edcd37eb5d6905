"""Spark session configuration and helpers for the library's jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, shuffles of over 2000 partitions report average block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and multi-table jobs reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8

# Maps (session, config key) to the original value, followed by the active overrides in order.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_override_lock = threading.Lock()


def build_session(
    app_name: str = "chatbazaar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect job results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_configured(spark: SparkSession, key: str) -> bool:
    """Return whether a config key was explicitly set by the user or the cluster."""
    return spark.conf.get(key, None) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings within a `with` block.

    Blocks may overlap across threads. A setting's original value is restored when the last exits.
    """
    token = object()
    with _override_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _end_override(spark, key, token)


def _end_override(spark: SparkSession, key: str, token: object) -> None:
    values_by_token = _overrides[spark, key]
    del values_by_token[token]
    *_, value = values_by_token.values()
    if len(values_by_token) == 1:
        del _overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
