"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatbazaar.schemas import INPUT_TABLES

# Force large-scale execution plans on small inputs: auto-broadcast is disabled and every shuffle
# keeps multiple partitions. The session time zone is far from UTC to expose any dependence on it.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

# Placeholder values for required columns that a test does not set.
COLUMN_DEFAULTS = {
    "users": {
        "username": "someone",
        "email": "someone@mail.example",
        "full_name": "Some One",
    },
    "chats": {"chat_type": "group"},
    "messages": {"content": "hello", "sender_id": 1, "chat_id": 1, "is_deleted": False},
    "marketplace_items": {
        "message_id": 0,
        "seller_id": 1,
        "chat_id": 1,
        "title": "a",
        "price": 1,
    },
    "api_pages": {
        "crawl_id": 1,
        "page": 1,
        "http_status": 200,
        "fetched_at": "2024-01-01",
    },
    "signups": {"full_name": "Some One", "received_at": "2025-01-01"},
    "api_requests": {"sent_fields": [], "received_at": "2025-01-01"},
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Timestamps and decimals may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in records], schema
    )


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = ({**COLUMN_DEFAULTS.get(table, {}), **row} for row in rows)
    pq.write_table(
        create_arrow_table(INPUT_TABLES[table].ddl, rows_with_defaults), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def page(
    fetch_id: int, resource: str, items: list, page_no: int = 1, **fields: object
) -> dict:
    body = json.dumps({"items": items, "page": page_no, **fields}, ensure_ascii=False)
    return {"fetch_id": fetch_id, "resource": resource, "page": page_no, "body": body}


def make_extract_line(line_no: int, resource: str, **data: object) -> dict:
    return {
        "line_no": line_no,
        "line": json.dumps({"resource": resource, "data": data}),
    }


def request(
    request_id: int, kind: str, body: dict | None = None, **fields: object
) -> dict:
    """Build an API request row whose `sent_fields` are the keys of `body`."""
    payload = {"body": body, "sent_fields": list(body or {})}
    return {"request_id": request_id, "kind": kind, **payload, **fields}


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted ascending with nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        if not all(map(_is_close, actual_row.values(), expected_row.values())):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    assert type(got) is type(wanted) or got != wanted
    return got == wanted


def _sort_key(value: object) -> tuple:
    if isinstance(value, (dict, list, tuple)):
        return (
            1,
            [
                _sort_key(v)
                for v in (value.values() if isinstance(value, dict) else value)
            ],
        )
    return (0,) if value is None else (1, value)


def _coerce_value(value: object, kind: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            name: _coerce_value(item, kind.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_timestamp(kind) and isinstance(value, str):
        return parse_utc(value)
    return Decimal(str(value)) if pa.types.is_decimal(kind) else value
