"""Listing search, for a single query or a batch of logged search requests.

A batch cannot be processed by cross joining searches with listings, or by joining on chat alone,
since one chat can hold much of the marketplace. The work is split so that it scales with the
number of listings plus the number of searches:

1. Searches that differ only in price share a *scope*, which serves as an equi-join key. A listing
   is expanded to one row per filter combination in use, plus one per matching term searched with
   those filters. A wildcard-only term reduces to a minimum text length.
2. A price range is a disjoint union of a few aligned *bands* of cents, whose widths are powers of
   16. A listing falls in one band of each width.
3. The count and first page are computed once per scope and band. Each search sums the counts of
   its bands and merges their pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import or_zero, price_literal
from chatbazaar.functions.terms import (
    character_ngrams,
    matches_any_lowercased,
    extract_literal_segments,
    matches_any,
    build_like_pattern,
)
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import collect_by_position, top_n_per_group
from chatbazaar.operators.paging import DEFAULT_PAGE_SIZE, newest_first
from chatbazaar.operators.sieve import bloom_filter_predicate
from chatbazaar.scratch import materialize

EQUALITY_FILTERS = ("chat_id", "seller_id", "category_id", "status")

_TEXT_COLUMNS = ("title", "description")
_BAND_KEYS = ("scope_id", "shift", "band")
_BAND_BITS = 4
# Prices in cents are offset to be positive; every decimal(10,2) then fits in this many bits.
_PRICE_BITS = 36
_ANCHOR_LENGTHS = (1, 2, 4, 8)


def search_listings(
    listings: DataFrame,
    chat_id: int | None = None,
    seller_id: int | None = None,
    status: str | None = None,
    category_id: int | None = None,
    min_price: Decimal | float | None = None,
    max_price: Decimal | float | None = None,
    term: str | None = None,
) -> DataFrame:
    """Return listings matching all filters. None and empty strings are ignored; zero is not."""
    for column, value in zip(
        EQUALITY_FILTERS, (chat_id, seller_id, category_id, status or None)
    ):
        if value is not None:
            listings = listings.filter(F.col(column) == value)
    if min_price is not None:
        listings = listings.filter(F.col("price") >= price_literal(min_price))
    if max_price is not None:
        listings = listings.filter(F.col("price") <= price_literal(max_price))
    if term:
        listings = listings.filter(
            matches_any(build_like_pattern(F.lit(term)), *_TEXT_COLUMNS)
        )
    return listings


def execute_searches(
    requests: DataFrame, listings: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the match count and first page of listing ids for each search request."""
    search_requests = _normalise_requests(requests)
    # Identify each distinct search by its lowest request id.
    searches = materialize(
        search_requests.groupBy("search").agg(F.min("request_id").alias("search_id"))
    )
    # Safe to collect: the number of distinct lengths is bounded by the longest term's length.
    min_lengths = searches.agg(F.collect_set("search.scope.length")).first()[0]
    lengths = F.lit(min_lengths).cast("array<int>")
    search_bands = _expand_price_bands(
        _expand_length_classes(searches.select("search_id", "search.*"), lengths)
    )
    scopes = materialize(
        search_bands.groupBy("scope")
        .agg(F.collect_set("shift").alias("shifts"))
        .withColumn("scope_id", F.monotonically_increasing_id())
    )
    search_bands = lookup_join(
        search_bands, scopes.drop("shifts"), "scope", spread_by="search_id"
    )
    search_bands = materialize(search_bands.select("search_id", *_BAND_KEYS))

    listing_scopes = materialize(_expand_listing_scopes(listings, scopes, lengths))
    listing_bands = materialize(
        lookup_join(listing_scopes, scopes, "scope", spread_by="id", how="inner")
        .withColumn("shift", F.explode("shifts"))
        .withColumn("band", _shift_right("cents", "shift"))
        .select(*_BAND_KEYS, "id", "created_at")
    )
    listing_bands = lookup_join(
        listing_bands,
        search_bands.select(*_BAND_KEYS).distinct(),
        _BAND_KEYS,
        spread_by="id",
        how="left_semi",
    )
    band_pages = (
        top_n_per_group(listing_bands, _BAND_KEYS, newest_first(), page_size)
        .groupBy(*_BAND_KEYS)
        .agg(F.collect_list(F.struct("id", "created_at")).alias("newest"))
    )
    band_results = (
        listing_bands.groupBy(*_BAND_KEYS).count().join(band_pages, list(_BAND_KEYS))
    )
    partial_results = materialize(
        lookup_join(
            search_bands, band_results, _BAND_KEYS, spread_by="search_id", how="inner"
        )
    )

    totals = partial_results.groupBy("search_id").agg(F.sum("count").alias("total"))
    candidates = partial_results.select("search_id", F.inline("newest"))
    first_pages = (
        top_n_per_group(candidates, ["search_id"], newest_first(), page_size)
        .groupBy("search_id")
        .agg(collect_by_position("id").alias("first_page"))
    )
    results = searches.join(totals, "search_id").join(first_pages, "search_id")
    return lookup_join(
        search_requests, results, "search", spread_by="request_id"
    ).select(
        "request_id",
        or_zero("total").alias("total"),
        F.coalesce("first_page", F.array()).alias("first_page"),
    )


def _normalise_requests(requests: DataFrame) -> DataFrame:
    """Build each request's `search` struct: a scope and a half-open price range in cents.

    Struct equality treats null fields as equal, so the struct is a null-safe join key.
    """
    filters = F.struct(
        "chat_id",
        F.col("user_id").alias("seller_id"),
        "category_id",
        F.nullif("body.status", F.lit("")).alias("status"),
    )
    pattern = build_like_pattern(F.nullif("body.term", F.lit("")))
    has_literal = pattern.rlike("[^%_]")
    scope = _build_scope(
        filters,
        F.when(has_literal, pattern),
        F.when(~has_literal, F.regexp_count(pattern, F.lit("_"))),
    )
    search = F.struct(
        scope.alias("scope"),
        F.coalesce(_to_offset_cents("body.min_price"), F.lit(0)).alias("start"),
        F.coalesce(
            _to_offset_cents("body.max_price") + 1, F.lit(2**_PRICE_BITS)
        ).alias("end"),
    )
    search_requests = requests.filter(F.col("kind") == "search_listings")
    return search_requests.select("request_id", search.alias("search"))


def _build_scope(
    filters: Column, pattern: Column | None, length: Column | None
) -> Column:
    return F.struct(
        filters.alias("filters"),
        F.lit(pattern).cast("string").alias("pattern"),
        F.lit(length).cast("int").alias("length"),
    ).alias("scope")


def _expand_length_classes(searches: DataFrame, lengths: Column) -> DataFrame:
    """Expand each minimum-length search to one row per length class that it covers.

    A listing's class is the largest value in `lengths` not exceeding its longest text's length.
    """
    min_length = F.col("scope.length")
    expanded = searches.withColumn(
        "class", F.explode_outer(F.filter(lengths, lambda n: n >= min_length))
    )
    return expanded.withColumn(
        "scope", F.col("scope").withField("length", F.col("class"))
    )


def _expand_price_bands(searches: DataFrame) -> DataFrame:
    """Expand each search to one row per price band. Band b holds prices with `cents >> shift = b`.

    At each width a range covers the bands [first, last). Bands that form a complete band of the
    next width are handled at that width, which leaves a short run at either end.
    """
    fan_out = 2**_BAND_BITS
    first = -_shift_right(-F.col("start"), "shift")
    last = _shift_right("end", "shift")
    left_end = F.least(first + F.pmod(-first, fan_out), last)
    right_start = F.greatest(last - F.pmod(last, fan_out), left_end)
    edge_ranges = F.array(
        F.struct(first.alias("low"), left_end.alias("high")),
        F.struct(right_start.alias("low"), last.alias("high")),
    )
    shifts = F.lit(list(range(0, _PRICE_BITS + 1, _BAND_BITS)))
    return (
        searches.withColumn("shift", F.explode(shifts))
        .select("search_id", "scope", "shift", F.inline(edge_ranges))
        .filter(F.col("low") < F.col("high"))
        .withColumn("band", F.explode(F.sequence("low", F.col("high") - 1)))
    )


def _expand_listing_scopes(
    listings: DataFrame, scopes: DataFrame, lengths: Column
) -> DataFrame:
    """Expand each listing to one row per `scope` that it could match."""
    requested_scopes = scopes.select("scope.*")
    filter_masks = requested_scopes.select(
        *(F.col("filters")[name].isNotNull() for name in EQUALITY_FILTERS)
    )
    combinations = filter_masks.distinct().take(2 ** len(EQUALITY_FILTERS))

    def build_filter_key(mask: Sequence[bool]) -> Column:
        filter_flags = zip(mask, EQUALITY_FILTERS)
        values = [
            F.when(F.lit(is_used), F.col(name)).alias(name)
            for is_used, name in filter_flags
        ]
        non_null_count = sum(value.isNotNull().cast("int") for value in values)
        return F.when(non_null_count == sum(mask), F.struct(*values))

    filter_keys = map(
        build_filter_key, combinations or [[False] * len(EQUALITY_FILTERS)]
    )
    keyed_listings = listings.select(
        "id",
        "created_at",
        _to_offset_cents("price").alias("cents"),
        F.array_compact(F.array(*filter_keys)).alias("places"),
        *(F.lower(name).alias(name) for name in _TEXT_COLUMNS),
    )
    max_text_length = F.greatest(*map(F.length, _TEXT_COLUMNS))
    length_class = F.array_max(F.filter(lengths, lambda n: n <= max_text_length))
    without_pattern = keyed_listings.withColumn(
        "length", F.explode(F.array_distinct(F.array(F.lit(None), length_class)))
    )
    without_pattern = without_pattern.withColumn("filters", F.explode("places"))
    candidates = keyed_listings.join(
        _term_candidates(keyed_listings, requested_scopes.dropna(subset="pattern")),
        "id",
    )
    pattern_matches = candidates.filter(
        matches_any_lowercased(F.col("pattern"), *_TEXT_COLUMNS)
    )
    scope = _build_scope(F.col("filters"), F.col("pattern"), F.col("length"))
    return union_by_name([without_pattern, pattern_matches]).select(
        scope, "id", "created_at", "cents"
    )


def _term_candidates(keyed_listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (`id`, `filters`, `pattern`) for listings that pass the filters and may match.

    A text can match a pattern only if it contains the pattern's anchor, a literal substring.
    Bloom filters prune n-grams that are not anchors for the listing's filters before any shuffle.
    """
    anchors = _with_anchors(terms.select("pattern").distinct())
    join_keys = ["filters", "anchor"]
    anchored_terms = lookup_join(terms, anchors, "pattern", spread_by="filters")
    anchored_terms = materialize(anchored_terms.select(*join_keys, "pattern"))
    anchor_lengths = anchored_terms.agg(F.collect_set(F.length("anchor"))).first()[0]
    ngram_arrays = (
        character_ngrams(F.concat_ws("\n", *_TEXT_COLUMNS), n) for n in anchor_lengths
    )
    ngrams = F.array_distinct(F.concat(F.array().cast("array<string>"), *ngram_arrays))
    listing_anchors = materialize(
        keyed_listings.select("id", "places", F.explode(ngrams).alias("anchor"))
        .filter(bloom_filter_predicate(anchored_terms.select("anchor"), "anchor"))
        .select("id", "anchor", F.explode("places").alias("filters"))
        .filter(bloom_filter_predicate(anchored_terms.select(*join_keys), *join_keys))
    )
    return lookup_join(
        listing_anchors, anchored_terms, join_keys, spread_by="id", how="inner"
    ).drop("anchor")


def _with_anchors(patterns: DataFrame) -> DataFrame:
    """Choose each pattern's `anchor`: of its longest n-grams, the rarest across all patterns."""
    ngrams = F.concat(*(character_ngrams(F.col("run"), n) for n in _ANCHOR_LENGTHS))
    segments = patterns.withColumn(
        "run", F.explode(extract_literal_segments(F.col("pattern")))
    )
    candidates = segments.select(
        "pattern", F.explode(F.array_distinct(ngrams)).alias("anchor")
    )
    anchor_counts = candidates.groupBy("anchor").count()
    sort_key = F.struct(-F.length("anchor"), "count", "anchor")
    return (
        lookup_join(candidates, anchor_counts, "anchor", spread_by="pattern")
        .groupBy("pattern")
        .agg(F.min_by("anchor", sort_key).alias("anchor"))
    )


def _to_offset_cents(price: str) -> Column:
    return (F.col(price) * 100).cast("bigint") + 2 ** (_PRICE_BITS - 1)


def _shift_right(number: Column | str, bits: str) -> Column:
    return F.call_function("shiftright", number, bits)
