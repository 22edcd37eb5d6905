"""Landed responses from the paginated API, each `{"items": [...], "page": ..., "total": ...}`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.functions.jsontext import build_object_schema, cast_variant
from chatbazaar.operators.ordering import Order, collect_by_position
from chatbazaar.operators.paging import paginate, with_page_fields
from chatbazaar.schemas import API_PAGES
from chatbazaar.sources.records import record_type, typed_fields, with_parsed_json

HTTP_OK = 200
CRAWL_KEYS = ("crawl_id", "resource")
PAGE_KEYS = (*CRAWL_KEYS, "page")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read response bodies saved as `<resource>/<crawl id>/<page>-<fetch id>.json` as API pages.

    Each file is treated as an HTTP 200 response. A path that does not match this pattern fails
    the read, since skipping the file would silently drop records.
    """
    path = F.col("_metadata.file_path")
    pattern = r"/(\w+)/(\d+)/(\d+)-(\d+)\.json\z"
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not the name of a page file: "), path)
    )
    valid_path = F.when(path.rlike(pattern), path).otherwise(invalid_path_error)
    path_fields = ("resource", "crawl_id", "page", "fetch_id")
    responses = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).select(
        *(
            F.regexp_extract(valid_path, pattern, n).alias(name)
            for n, name in enumerate(path_fields, 1)
        ),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    return API_PAGES.conform(responses)


def parse_responses(pages: DataFrame, element_type: str = record_type([])) -> DataFrame:
    """Parse each response, adding the `good` validity flag, raw `items` and reported totals.

    A response is valid if its status is 200 and its body is one JSON object with an items array.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    page_type = build_object_schema(
        ["total", "total_pages"], items=f"array<{element_type}>"
    )
    parsed = with_parsed_json(pages, "_page", body, page_type)
    items = F.col("_page.items")
    is_valid = items.isNotNull()
    return parsed.select(
        *pages.columns,
        is_valid.alias("good"),
        items.alias("items"),
        F.when(is_valid, cast_variant(F.col("_page.total"), "bigint")).alias("total"),
        F.when(is_valid, cast_variant(F.col("_page.total_pages"), "bigint")).alias(
            "total_pages"
        ),
    )


def page_records(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each response to one row per item, with its `position` and typed fields.

    A response without items keeps one row, with a null position, so that a single pass over
    the bodies yields both the records and the validity of every response.
    """
    response_columns = ["fetch_id", *PAGE_KEYS, "good"]
    return (
        parse_responses(pages, record_type(fields))
        .select(
            *response_columns, F.posexplode_outer("items").alias("position", "data")
        )
        .select(*response_columns, "position", *typed_fields(fields))
    )


def latest_successful_fetches(responses: DataFrame) -> DataFrame:
    """Return the `fetch_id` of each page's latest valid response, or null if it has none."""
    latest_fetch_id = F.max(F.when(F.col("good"), F.col("fetch_id")))
    return responses.groupBy(*PAGE_KEYS).agg(latest_fetch_id.alias("fetch_id"))


def require_all_pages(fetches: DataFrame) -> None:
    """Raise if a page has no valid response, as partial data would look like a drop in metrics."""
    failed = fetches.filter(F.col("fetch_id").isNull()).first()
    if failed:
        page = f"page {failed.page} of {failed.resource} (crawl {failed.crawl_id})"
        raise ValidationError(f"{page} has no good response")


def to_page_documents(df: DataFrame, order: Order, page_size: int) -> DataFrame:
    """Paginate all rows into documents in the API's response format, one row per page."""
    pages = (
        paginate(df, order, page_size)
        .groupBy("page", "total")
        .agg(collect_by_position(F.struct(*df.columns)).alias("items"))
    )
    return with_page_fields(pages, page_size).select(
        "items",
        "page",
        F.lit(page_size).alias("page_size"),
        "has_next",
        "next_page",
        "prev_page",
        "total",
        "total_pages",
    )
