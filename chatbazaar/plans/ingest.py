"""Jobs that ingest an NDJSON extract into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.functions.labels import message_type_label
from chatbazaar.functions.times import utc_date
from chatbazaar.operators.keyed import latest_per_key
from chatbazaar.scratch import materialize, scratch_path, scratch_scope
from chatbazaar.sources.lines import REJECTED, line_records, route_lines, split_routed
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Replace, open_store


def ndjson_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one typed table per resource plus a `rejected` table, and return the rejected lines.

    A line is rejected if it is not a single JSON object ('malformed'), names an unknown resource
    ('unknown_resource'), or lacks a data object ('no_data') or an integer id ('no_id'). Other
    invalid values become null, and records are not deduplicated.
    """
    lines = open_tables(spark, data_dir).extract_lines
    target = open_store(spark, store)
    with scratch_scope(spark):
        routed = materialize(route_lines(lines), partition_by="destination")
        target.publish([Replace(*table) for table in split_routed(routed).items()])
    return target.read(REJECTED)


def ndjson_typed_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest record per message to a new directory, partitioned by UTC date.

    Timestamps are converted from their source offset, so the date may differ from the raw text.
    Messages with an unparseable timestamp are kept with a null date. Returns the written table.
    """
    fields = ["id", "sender_id", "chat_id", "content", "message_type", "sent_at"]
    records = line_records(
        open_tables(spark, data_dir).extract_lines, ["messages"], fields
    )
    messages = (
        latest_per_key(records.drop("resource"), ["id"], ["line_no"])
        .select(*fields, utc_date("sent_at").alias("sent_date"))
        .withColumn("message_type", message_type_label("message_type"))
    )
    output = output or scratch_path(spark, "messages")
    # Rebalance so that small date partitions get one file and large ones are split across tasks.
    messages.hint("rebalance", "sent_date").write.parquet(
        output, partitionBy="sent_date"
    )
    return spark.read.schema(messages.schema).parquet(output)


def ndjson_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest record, occurrence count and whether the username changed.

    Paginating over a changing list can return duplicates with different values. All fields come
    from the record with the highest line number, including nulls.
    """
    fields = ["id", "username", "email", "is_active"]
    records = line_records(
        open_tables(spark, data_dir).extract_lines, ["users"], fields
    )
    username_changed = F.coalesce(F.min("username") != F.max("username"), F.lit(False))
    return latest_per_key(
        records.select(*fields, F.col("line_no").alias("last_line_no")),
        ["id"],
        ["last_line_no"],
        F.count("*").alias("copies"),
        username_changed.alias("renamed"),
    )
