"""Export the API's full detail documents as NDJSON."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.errors import ConcurrentPublishError
from chatbazaar.files import Folder
from chatbazaar.functions.jsontext import LOSSLESS_JSON_OPTIONS
from chatbazaar.operators.frames import union_with_tag
from chatbazaar.schemas import DETAIL_DOCUMENTS
from chatbazaar.scratch import scratch_path, scratch_scope
from chatbazaar.serving.details import detail_documents
from chatbazaar.session import run_concurrently
from chatbazaar.sources.tables import open_tables

_VERSIONS_DIR = "_editions"
# Cap the records per file, since a compressed file is read by a single task.
_FILE_OPTIONS = {"maxRecordsPerFile": "500000", "zlib.compress.level": "BEST_SPEED"}


def export_detail_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export every chat, message, listing and seller profile with its related rows fully nested.

    A chat's members are split across documents of 250 each, numbered by `part`. Each run writes a
    new version under `output` and then publishes it, so `read_detail_documents` reads it instead of
    the previous export. Returns each document's key and nested rows, read back from the output.

    Every message embeds its sender, so the files are compressed unless `compression` is 'none'.
    """
    root = Folder(spark, output or scratch_path(spark, "documents"))
    version_dir = f"edition-{uuid.uuid4().hex}"
    options = {**LOSSLESS_JSON_OPTIONS, **_FILE_OPTIONS, "compression": compression}
    with scratch_scope(spark):
        writes = [
            partial(
                df.write.options(**options).json, f"{root.path}/{version_dir}/{name}"
            )
            for name, df in detail_documents(open_tables(spark, data_dir)).items()
        ]
        run_concurrently(spark, writes)
    if not root.child(_VERSIONS_DIR).create_text(
        str(_get_latest_version(root) + 1), version_dir
    ):
        raise ConcurrentPublishError(
            f"another export to {root.path} ended at the same time"
        )

    exported = {
        name: read_detail_documents(spark, root.path, name) for name in DETAIL_DOCUMENTS
    }
    part = F.coalesce("part", F.lit(1)).alias("part")
    nested_cols = ("members", "sender", "seller", "message", "categories")
    return union_with_tag("resource", exported).select(
        "resource", "id", part, *nested_cols
    )


def read_detail_documents(spark: SparkSession, output: str, resource: str) -> DataFrame:
    """Read a resource's documents from the latest export version, using the declared schema."""
    root = Folder(spark, output)
    version_dir = root.child(_VERSIONS_DIR).read_text(str(_get_latest_version(root)))
    # Spark parses ISO timestamps faster without an explicit format.
    reader = spark.read.options(timeZone="UTC", mode="FAILFAST")
    return reader.json(
        f"{root.path}/{version_dir}/{resource}", DETAIL_DOCUMENTS[resource].ddl
    )


def _get_latest_version(root: Folder) -> int:
    return max(
        (int(name) for name in root.child(_VERSIONS_DIR).names() if name.isdigit()),
        default=0,
    )
