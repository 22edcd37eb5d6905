"""Streaming file sources for input folders."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chatbazaar.errors import ValidationError
from chatbazaar.files import Folder
from chatbazaar.schemas import Table
from chatbazaar.sources.database import is_jdbc_url
from chatbazaar.sources.lines import with_file_metadata
from chatbazaar.sources.tables import open_tables, parquet_path

BYTES_PER_BATCH = 100 * 2**30
# Minimum number of batches per backfill, so that an interruption does not lose all progress.
BACKFILL_BATCHES = 3


def read_feed(
    spark: SparkSession,
    folder: str,
    table: Table,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's schema."""
    # Partition discovery (e.g. chat_id=7) only works when recursive file lookup is disabled.
    is_partitioned = Folder(spark, folder).has_match("*=*")
    reader = _build_stream_reader(spark, bytes_per_batch).option(
        "recursiveFileLookup", not is_partitioned
    )
    return reader.schema(table.ddl).parquet(folder).select(*table.columns)


def read_line_feed(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream JSON Lines files from a folder and its subfolders. File names define their order."""
    return with_file_metadata(_build_stream_reader(spark, bytes_per_batch).text(folder))


def backfill_feed(
    spark: SparkSession, data_dir: str, table: Table, work_dir: str
) -> DataFrame:
    """Read a stored input table as a stream, to backfill output tables from historical data.

    A table stored as a folder is read in place, so files added later are also picked up. A single
    file or a database table is first split into several files, once, under `work_dir`.
    """
    source = (
        None if is_jdbc_url(data_dir) else Folder(spark, parquet_path(data_dir, table))
    )
    if source is None or not source.is_folder():
        source = _split_into_files(
            open_tables(spark, data_dir).read(table), Folder(spark, work_dir)
        )
    require_same_source(Folder(spark, work_dir), source)
    # The largest batch size at which the files cannot fit into BACKFILL_BATCHES - 1 batches.
    max_batch_bytes = (source.size() - 1) // (BACKFILL_BATCHES - 1)
    return read_feed(
        spark, source.path, table, max(min(max_batch_bytes, BYTES_PER_BATCH), 1)
    )


def require_same_source(work_dir: Folder, source: Folder) -> None:
    """Record the stream's source folder on the first run, and raise if it changes later.

    Spark tracks processed files by path, so a different folder would cause reprocessing.
    """
    work_dir.create_text("source", source.qualified_path())
    original_path = work_dir.read_text("source")
    if original_path != source.qualified_path():
        raise ValidationError(
            f"this stream began with {original_path}, so {source.path} needs a new store"
        )


def _build_stream_reader(spark: SparkSession, bytes_per_batch: int) -> DataStreamReader:
    """Build a stream reader that accepts files however late they arrive.

    By default, Spark would skip files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def _split_into_files(df: DataFrame, work_dir: Folder) -> Folder:
    """Split `df` into Parquet files once and return their folder.

    The successful attempt's folder is recorded so that a resumed stream reads the same files.
    """
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    fingerprint = list(df.agg(F.count("*"), checksum).first())
    if not work_dir.has("backfill"):
        attempt_dir = f"files-{uuid.uuid4().hex}"
        rows_per_file = math.ceil(fingerprint[0] / BACKFILL_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            work_dir.child(attempt_dir).path
        )
        work_dir.create_text(
            "backfill", json.dumps({"folder": attempt_dir, "content": fingerprint})
        )
    metadata = json.loads(work_dir.read_text("backfill"))
    if metadata["content"] != fingerprint:
        raise ValidationError(
            "the table has changed since this stream copied it; keep a growing table as a folder"
        )
    return work_dir.child(metadata["folder"])
