"""Data quality checks to run on extracts before using them downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.jsontext import is_missing
from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.frames import union_with_tag, pad_groups
from chatbazaar.operators.joins import lookup_join
from chatbazaar.schemas import MAIN_RESOURCES
from chatbazaar.scratch import materialize
from chatbazaar.sources.lines import line_records, parse_lines
from chatbazaar.sources.pages import (
    CRAWL_KEYS,
    PAGE_KEYS,
    page_records,
    parse_responses,
)
from chatbazaar.sources.records import record_id


def missing_required_fields(lines: DataFrame) -> DataFrame:
    """Count total records and absent or null values for each resource and required field."""
    fields = sorted(
        {name for table in MAIN_RESOURCES.values() for name in table.required}
    )
    missing_flags = (
        parse_lines(lines, fields)
        .filter(F.col("resource").isin(*MAIN_RESOURCES) & F.col("data").isNotNull())
        .select(
            "resource",
            *(is_missing(F.col("data")[name]).alias(name) for name in fields),
        )
    )
    required = [
        f"{name}.{field}" for name, t in MAIN_RESOURCES.items() for field in t.required
    ]
    return (
        pad_groups(missing_flags, "resource", MAIN_RESOURCES)
        .groupBy("resource")
        .agg(
            F.count("id").alias("records"),
            *(F.count_if(name).alias(name) for name in fields),
        )
        .unpivot(["resource", "records"], fields, "field", "missing")
        .filter(F.concat_ws(".", "resource", "field").isin(required))
        .select("resource", "field", "records", "missing")
    )


def reconcile(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count ids in both extracts, ids in only one, and duplicates for each resource."""
    sources = {
        "pages": page_records(
            pages.filter(F.col("resource").isin(*MAIN_RESOURCES)), ["id"]
        ),
        "lines": line_records(lines, MAIN_RESOURCES, ["id"]),
    }
    id_counts = (
        union_with_tag("side", sources)
        .filter(F.col("id").isNotNull())
        .groupBy("id", "resource")
        .agg(*(F.count_if(F.col("side") == source).alias(source) for source in sources))
    )
    in_pages = F.col("pages") > 0
    in_lines = F.col("lines") > 0
    return (
        pad_groups(id_counts, "resource", MAIN_RESOURCES)
        .groupBy("resource")
        .agg(
            F.count_if(in_pages & in_lines).alias("in_both"),
            F.count_if(~in_lines).alias("only_pages"),
            F.count_if(~in_pages).alias("only_lines"),
            (or_zero(F.sum("pages")) - F.count_if(in_pages)).alias("page_repeats"),
            (or_zero(F.sum("lines")) - F.count_if(in_lines)).alias("line_repeats"),
        )
    )


def audit_crawls(pages: DataFrame) -> DataFrame:
    """Compare each crawl's response, page, record and id counts with the API-reported totals."""
    is_successful = F.col("good")
    ids = F.transform("items", record_id)
    page_stats = materialize(
        parse_responses(pages)
        .withColumn("ids", ids)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_successful).alias("good_responses"),
            F.max("total_pages").alias("total_pages"),
            F.max("total").alias("total"),
            F.max_by("ids", F.when(is_successful, F.col("fetch_id"))).alias("ids"),
        )
    )
    fetched = page_stats.filter(F.col("good_responses") > 0)
    crawls = page_stats.groupBy(*CRAWL_KEYS).agg(
        F.sum("responses").alias("responses"),
        F.sum(F.col("responses") - F.col("good_responses")).alias("bad_responses"),
        F.count_if(F.col("good_responses") > 0).alias("good_pages"),
        F.max("total_pages").alias("announced_pages"),
        F.max("total").alias("announced_total"),
        or_zero(F.sum(F.array_size("ids"))).alias("records"),
    )
    in_range_page_counts = (
        lookup_join(
            fetched,
            crawls.select(*CRAWL_KEYS, "announced_pages"),
            CRAWL_KEYS,
            spread_by="page",
        )
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.count_if(F.col("page").between(1, F.col("announced_pages"))).alias(
                "expected"
            )
        )
    )
    distinct_id_counts = (
        fetched.select(*CRAWL_KEYS, F.explode("ids").alias("id"))
        .groupBy(*CRAWL_KEYS)
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )
    return (
        crawls.join(in_range_page_counts, list(CRAWL_KEYS), "left")
        .join(distinct_id_counts, list(CRAWL_KEYS), "left")
        .select(
            *CRAWL_KEYS,
            "responses",
            "bad_responses",
            "good_pages",
            "announced_pages",
            "announced_total",
            F.when(F.col("announced_pages") < 0, 0)
            .otherwise(F.col("announced_pages") - or_zero("expected"))
            .alias("missing_pages"),
            "records",
            or_zero("distinct_ids").alias("distinct_ids"),
        )
    )
