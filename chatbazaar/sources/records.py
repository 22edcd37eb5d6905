"""Parse JSON records from the service's API into typed rows, regardless of delivery format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import (
    build_object_schema,
    parse_with_checksum,
    cast_variant,
    extract_verified_value,
)
from chatbazaar.operators.frames import with_pushdown_barrier
from chatbazaar.operators.joins import estimate_size_bytes
from chatbazaar.schemas import RESOURCES
from chatbazaar.session import is_configured

# A field has the same type in every resource, so mixed resources can be cast in one pass.
FIELD_TYPES = {
    name: dtype for table in RESOURCES.values() for name, dtype in table.columns.items()
}

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, sql_type: str
) -> DataFrame:
    """Add the JSON in `text` as the column `name`, parsed once however often it is referenced.

    Duplicate keys are valid JSON, and the last value is used. Spark supports this only through
    a session setting, which is enabled here unless it was set explicitly.
    """
    if not is_configured(df.sparkSession, _DUPLICATE_KEYS_SETTING):
        df.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    parsed = with_pushdown_barrier(
        _ensure_min_parallelism(df), "_sealed", parse_with_checksum(text)
    )
    return with_pushdown_barrier(
        parsed, name, extract_verified_value(F.col("_sealed"), text, sql_type)
    ).drop("_sealed")


def record_type(fields: Iterable[str]) -> str:
    """Return the schema of a raw record with `id` and the given fields."""
    return build_object_schema(["id", *fields])


def record_id(record: Column) -> Column:
    """Return a raw record's id, or null if it is missing or not an integer."""
    return cast_variant(record["id"], "bigint")


def typed_fields(fields: Iterable[str]) -> list[Column]:
    """Cast the given fields of the raw record `data` to their declared types."""
    return [
        cast_variant(F.col("data")[name], FIELD_TYPES[name]).alias(name)
        for name in fields
    ]


def _ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input with fewer read tasks than cores; parsing costs far more than a shuffle."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Spark uses the file open cost as the minimum split size.
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    estimated_tasks = estimate_size_bytes(df) / min_split_bytes
    return df.repartition(cores) if estimated_tasks < cores else df
