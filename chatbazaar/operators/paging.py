"""Stable pagination, including the metadata fields that the service returns with every page."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import ceil_div
from chatbazaar.operators.ordering import Order, collect_pages, with_row_numbers, top_n

# Page sizes that the service allows.
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 250
# Pages ending within this many rows use a top-k query; deeper pages need a distributed sort.
MAX_TOP_K_DEPTH = 1_000


def newest_first(time: str = "created_at", tiebreaker: str = "id") -> list[Column]:
    """Return the standard sort order: time descending with nulls first, ties broken by id."""
    return [F.desc_nulls_first(time), F.asc(tiebreaker)]


def paginate(
    df: DataFrame,
    order_by: Order,
    page_size: int = DEFAULT_PAGE_SIZE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `position`, `page`, `slot` and `total` to every row, paginating each key separately."""
    _validate_page_size(page_size)
    return with_row_numbers(df, order_by, keys).withColumns(
        {
            "page": ceil_div(F.col("position"), page_size),
            "slot": (F.pmod(F.col("position") - 1, page_size) + 1).cast("int"),
        }
    )


def build_pages(
    df: DataFrame,
    value_column: str,
    order_by: Order,
    page_size: int,
    keys: Sequence[str],
) -> DataFrame:
    """Return one row per key and `page`, with `total` and the ordered values as `entries`."""
    _validate_page_size(page_size)
    return collect_pages(df, keys, order_by, value_column, page_size)


def with_page_fields(pages: DataFrame, page_size: int) -> DataFrame:
    """Derive `total_pages`, `has_next`, `next_page` and `prev_page` from `page` and `total`."""
    page = F.col("page")
    has_next = F.col("total") > page * page_size
    return pages.withColumns(
        {
            "total_pages": ceil_div(F.col("total"), page_size),
            "has_next": has_next,
            "next_page": F.when(has_next, page + 1),
            "prev_page": F.when(page > 1, page - 1),
        }
    )


def get_page(
    df: DataFrame,
    order_by: Order,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    include_total: bool = True,
) -> DataFrame:
    """Return one page of rows, each with its overall `position` and the pagination fields.

    If `include_total` is false, skip the full count and fetch one extra row to derive `has_next`.
    """
    _validate_page_size(page_size)
    if page < 1:
        raise ValueError(f"page must be at least 1, not {page}")
    end = page * page_size
    if end > MAX_TOP_K_DEPTH:
        numbered = with_row_numbers(df, order_by).select(
            "position", *df.columns, "total"
        )
    elif include_total:
        numbered = top_n(df, order_by, end).withColumn(
            "total", df.agg(F.count("*")).scalar()
        )
    else:
        fetched_count = F.count("*").over(Window.partitionBy())
        numbered = top_n(df, order_by, end + 1).withColumn("total", fetched_count)
    page_rows = numbered.filter(F.col("position").between(end - page_size + 1, end))
    position_columns = {
        "position": F.col("position").cast("bigint"),
        "page": F.lit(page).cast("bigint"),
    }
    result = with_page_fields(page_rows.withColumns(position_columns), page_size)
    return (
        result.drop("page")
        if include_total
        else result.drop("page", "total", "total_pages")
    )


def get_page_after(
    df: DataFrame,
    last_time: datetime | None,
    last_id: int,
    page_size: int = DEFAULT_PAGE_SIZE,
    time: str = "created_at",
) -> DataFrame:
    """Return the next newest-first page using keyset pagination, at the same cost at any depth."""
    _validate_page_size(page_size)
    cursor_time = F.lit(last_time).cast("timestamp")
    is_older = (
        F.col(time).isNotNull() if last_time is None else F.col(time) < cursor_time
    )
    is_tie_after_cursor = F.col(time).eqNullSafe(cursor_time) & (F.col("id") > last_id)
    return top_n(
        df.filter(is_older | is_tie_after_cursor), newest_first(time), page_size
    )


def _validate_page_size(page_size: int) -> None:
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page size must be between 1 and {MAX_PAGE_SIZE}, not {page_size}"
        )
