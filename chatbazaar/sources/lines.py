"""Newline-delimited JSON in which every line is `{"resource": name, "data": record}`."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import LOSSLESS_JSON_OPTIONS, build_object_schema
from chatbazaar.operators.frames import first_matching_label
from chatbazaar.schemas import RESOURCES
from chatbazaar.sources.records import (
    FIELD_TYPES,
    record_id,
    record_type,
    typed_fields,
    with_parsed_json,
)

REJECTED = "rejected"


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line`, with a `line_no` that sorts by file name, then position."""
    return with_line_numbers(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each `line` of a batch or streaming text source with its `file` and `block` offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign a `line_no` to the output of `with_file_metadata`, unless it already has one.

    A task reads a block sequentially, so the increasing row id gives the order within a block.
    """
    if "line_no" in lines.columns:
        return lines
    position = F.struct("file", "block", F.monotonically_increasing_id().alias("row"))
    return lines.select(position.alias("line_no"), "line")


def to_lines(resource: str, records: DataFrame) -> DataFrame:
    """Serialize each row as a JSON `line` tagged with its resource, ready for `write.text`."""
    envelope = F.struct(
        F.lit(resource).alias("resource"), F.struct(*records.columns).alias("data")
    )
    return records.select(F.to_json(envelope, LOSSLESS_JSON_OPTIONS).alias("line"))


def tag_record_json(record: Column, *tags: Column) -> Column:
    """Wrap an already serialized record in an envelope, with `tags` as the fields before `data`."""
    prefix = F.regexp_replace(F.to_json(F.struct(*tags)), r"\}\z", ',"data":')
    return F.concat(prefix, record, F.lit("}"))


def parse_lines(lines: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Add `resource`, the raw record `data` with the given fields, and any rejection `reason`.

    `origin` is the fetch and array position that a line came from, if the writer recorded them.
    """
    envelope_type = build_object_schema(
        resource="string", origin="array<bigint>", data=record_type(fields)
    )
    parsed = with_parsed_json(lines, "_envelope", F.col("line"), envelope_type)
    envelope = F.col("_envelope")
    resource = envelope["resource"]
    reason = first_matching_label(
        {
            "malformed": envelope.isNull(),
            "unknown_resource": resource.isNull() | ~resource.isin(*RESOURCES),
            "no_data": envelope["data"].isNull(),
            "no_id": record_id(envelope["data"]).isNull(),
        }
    )
    return parsed.select(*lines.columns, "_envelope.*", reason.alias("reason"))


def line_records(
    lines: DataFrame, resources: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Return `line_no`, `resource` and typed fields for each valid line of the given resources."""
    is_valid = F.col("resource").isin(*resources) & record_id(F.col("data")).isNotNull()
    # Only parse lines that contain a resource name, or Unicode escapes that could encode one.
    prefilters = (F.col("line").contains(text) for text in (*resources, "\\u00"))
    records = parse_lines(lines.filter(reduce(or_, prefilters)), fields).filter(
        is_valid
    )
    return records.select("line_no", "resource", *typed_fields(fields))


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse and cast all lines in one pass, setting `destination` to the resource or 'rejected'."""
    is_rejected = F.col("reason").isNotNull()
    return parse_lines(lines, FIELD_TYPES).select(
        F.when(is_rejected, REJECTED).otherwise(F.col("resource")).alias("destination"),
        "line_no",
        "reason",
        F.when(is_rejected, F.col("line")).alias("line"),
        *typed_fields(FIELD_TYPES),
    )


def split_routed(routed: DataFrame) -> dict[str, DataFrame]:
    """Split `route_lines` output into one DataFrame per destination, each with its own columns."""
    destination_columns = {
        name: list(table.columns) for name, table in RESOURCES.items()
    }
    destination_columns[REJECTED] = ["reason", "line"]
    return {
        name: routed.filter(F.col("destination") == name).select("line_no", *columns)
        for name, columns in destination_columns.items()
    }
