"""Training corpus tables, each stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` with its stored schema, preserving extra columns."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(
            f"a corpus has the tables {', '.join(TABLE_SCHEMAS)}, not {name!r}"
        )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
