"""Report-only data quality checks on the input tables at `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.quality import extracts
from chatbazaar.sources.tables import open_tables


def check_extract_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required fields per resource in the NDJSON extract.

    Returns one row per required field of the six main resources, with the resource's record count
    and the number of records where the field is absent or null. Values of the wrong type count as
    present, and records are not deduplicated.
    """
    return extracts.missing_required_fields(open_tables(spark, data_dir).extract_lines)


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed pages with the NDJSON extract by id.

    Returns one row per main resource, counting ids in both extracts, ids in only one, and
    duplicates in each. Records without an integer id are ignored.
    """
    tables = open_tables(spark, data_dir)
    return extracts.reconcile(tables.api_pages, tables.extract_lines)


def page_crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pagination completeness: failed responses, missing pages and duplicate records.

    Returns one row per crawl. A page is missing if it is within the reported page count but has no
    successful response; `missing_pages` is null if no page count was reported. Records and distinct
    ids are counted from each page's latest successful response.
    """
    return extracts.audit_crawls(open_tables(spark, data_dir).api_pages)
