"""Extract stage: convert landed API pages to tagged NDJSON or typed rows."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.files import RunFolder
from chatbazaar.functions.jsontext import (
    quote_numbers,
    unescape_surrogates,
    unquote_numbers,
)
from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.keyed import latest_per_key
from chatbazaar.schemas import CHAT_MESSAGES
from chatbazaar.scratch import materialize, scratch_path
from chatbazaar.sources import pages as api
from chatbazaar.sources.lines import parse_lines, read_line_files, tag_record_json
from chatbazaar.sources.records import record_id, record_type
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Upsert, open_store

log = logging.getLogger(__name__)

LINES_STAGE = "lines"


def write_lines(
    pages: DataFrame, run: RunFolder, keep_all_fetches: bool = False
) -> DataFrame:
    """Write one NDJSON line per record to the run directory, overwriting its previous lines.

    If a page was fetched successfully more than once, only the latest response is used. With
    `keep_all_fetches`, all are used and each line includes an `origin` so the transform can order
    duplicates. Only `chat_messages`, which duplicates other data, may have missing pages.

    Returns one row per page with the `fetch_id` of its latest successful response.
    """
    start_time = time.monotonic()
    responses = materialize(
        api.parse_responses(pages).select("fetch_id", *api.PAGE_KEYS, "good")
    )
    fetches = api.latest_successful_fetches(responses)
    api.require_all_pages(fetches.filter(F.col("resource") != CHAT_MESSAGES.name))
    tags = [F.col("resource")]
    if keep_all_fetches:
        tags.append(F.array("fetch_id", "position").alias("origin"))
    else:
        # Anti-joining on the few unused fetch ids usually avoids shuffling the response bodies.
        unused_ids = responses.select("fetch_id").join(
            fetches.dropna(), "fetch_id", "left_anti"
        )
        pages = pages.join(materialize(unused_ids), "fetch_id", "left_anti")

    metrics = Observation()
    records = _extract_record_json(pages).observe(
        metrics,
        F.count("*").alias("rows"),
        F.count_if(F.col("position") == 0).alias("pages"),
    )
    run.clear_stage(LINES_STAGE)
    records.select(tag_record_json(F.col("record"), *tags)).write.text(
        f"{run.path}/{LINES_STAGE}"
    )
    if not metrics.get["rows"]:
        raise ValidationError("the extract is empty")
    log.info(
        "extracted %(rows)d rows from %(pages)d pages in %(seconds).1f s",
        {**metrics.get, "seconds": time.monotonic() - start_time},
    )
    return fetches


def extract_pages_to_ndjson(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = "latest",
) -> DataFrame:
    """Convert landed pages to NDJSON under `<work_dir>/run-<run_id>/lines`.

    Each record in a page's latest successful response becomes one line, with its values unchanged.
    A rerun overwrites the run's lines. The job fails if the extract is empty or a main resource is
    missing a page.

    Returns per-resource counts of pages used and skipped, and of lines and distinct ids read back.
    """
    run = RunFolder(spark, work_dir or scratch_path(spark, "extract"), run_id)
    fetches = write_lines(open_tables(spark, data_dir).api_pages, run)
    page_counts = fetches.groupBy("resource").agg(
        F.count("fetch_id").alias("pages_used"),
        F.count_if(F.col("fetch_id").isNull()).alias("pages_skipped"),
    )
    line_counts = (
        parse_lines(read_line_files(spark, f"{run.path}/{LINES_STAGE}"))
        .groupBy("resource")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(record_id(F.col("data"))).alias("distinct_ids"),
        )
    )
    return page_counts.join(line_counts, "resource", "left").withColumns(
        {name: or_zero(name) for name in ("lines", "distinct_ids")}
    )


def read_resource_pages(
    spark: SparkSession,
    data_dir: str,
    resource: str,
    fields: Sequence[str],
    store: str | None = None,
) -> DataFrame:
    """Return the latest typed record per id of a paginated resource.

    `copies` counts each id's occurrences. Failed responses are upserted into the store's
    `quarantined_responses` table.
    """
    pages = open_tables(spark, data_dir).api_pages.filter(F.col("resource") == resource)
    records = materialize(api.page_records(pages, ["id", *fields]))
    failed_fetches = records.filter(~F.col("good")).select("fetch_id")
    quarantined = pages.join(failed_fetches, "fetch_id", "left_semi")
    open_store(spark, store).publish(
        [Upsert("quarantined_responses", quarantined, ["fetch_id"])]
    )
    latest = latest_per_key(
        records.dropna(subset="id"),
        ["id"],
        ["fetch_id", "position"],
        F.count("*").alias("copies"),
    )
    return latest.select("id", *fields, "copies")


def read_listing_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read listings from landed pages, deduplicating across overlapping or retried pages.

    All fields come from a listing's latest record, and `copies` counts its occurrences. Values
    that cannot be cast to their type become null. Failed responses go to `quarantined_responses`.
    """
    fields = [
        "seller_id",
        "chat_id",
        "category_id",
        "title",
        "price",
        "status",
        "image_urls",
        "created_at",
    ]
    return read_resource_pages(spark, data_dir, "marketplace_items", fields, store)


def _extract_record_json(pages: DataFrame) -> DataFrame:
    """Explode successful responses into one JSON string per item.

    Items are extracted from the raw text because variants reorder keys and round numbers. Only
    string items are serialized from their variant, since text parsing strips their quotes.
    """

    def to_json_text(variant: Column, text: Column) -> Column:
        is_object = variant.try_cast(record_type([])).isNotNull()
        is_string = ~is_object & (F.schema_of_variant(variant) == "STRING")
        raw_json = F.coalesce(unquote_numbers(text), F.lit("null"))
        return F.when(is_string, F.to_json(variant)).otherwise(raw_json)

    item_texts = F.from_json(quote_numbers(F.col("body")), "items array<string>")[
        "items"
    ]
    records = F.zip_with("items", item_texts, to_json_text)
    return (
        api.parse_responses(pages, element_type="variant")
        .select(
            "resource", "fetch_id", F.posexplode(records).alias("position", "record")
        )
        .withColumn("record", unescape_surrogates(F.col("record")))
    )
