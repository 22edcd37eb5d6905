"""License detection by matching digests of canonicalized text.

Copies of a license differ in case, punctuation, line breaks, list markers, copyright lines and a
few spellings. After normalization they are identical, so a hash join on SHA-256 digests identifies
them, and altered wording never matches. Each document is looked up in full, and also by paragraph
and by line to find notices embedded in longer texts. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import typed_literal, document_key, text_or_empty
from chatbazaar.llm.frames import (
    MAX_BROADCAST_BYTES,
    join_lookup_table,
    with_computed_columns,
)
from chatbazaar.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    build_license_catalog,
    build_long_license_digests,
)
from chatbazaar.scratch import materialize

# Maps equivalent words in license texts to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
# Matches lines that name a copyright holder, but not wrapped sentences that mention copyright.
COPYRIGHT_LINE_PATTERN = (
    r"^[\x00-\x2F\x3A-\x40]*?(©|\(c\)\s*\d|copr\.|copyright\s*(©|\(c\))"
    r"|copyright\s++(?!(notices?|holders?|owners?|laws?|licen[cs]e|and|or|in|on|to)\b)\S)"
)
LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(\d{1,2}|[a-z])[.)]\s(?!\d)"


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the licenses from `catalog` (`license`, `category`, `text`) declared in each document.

    Returns `doc_id`, the full text's `canonical_sha256`, `whole_text_license` if that digest
    matches, the sorted `licenses` found, and their most restrictive `category`. Categories outside
    `CATEGORIES` rank as most restrictive. The default catalog combines `build_license_catalog` and
    `build_long_license_digests`. 'All rights reserved' applies only if no other license is found.

    Null, empty or unmatched texts have no licenses and a null category. Duplicate documents produce
    one row. A text listed under several licenses matches all of them, and the first by name becomes
    `whole_text_license`. Catalog rows with a null license or empty canonical text are ignored.
    """
    spark, lines = docs.sparkSession, F.col("lines")
    if catalog is None:
        catalog_digests = compute_license_digests(build_license_catalog(spark)).union(
            build_long_license_digests(spark)
        )
    else:
        catalog_digests = compute_license_digests(catalog)

    paragraphs = F.transform(
        F.split(F.concat_ws("\n", lines), "\n\n+"),
        lambda text: _join_canonical_lines(F.split(text, "\n")),
    )
    segments = F.array_distinct(
        F.concat(F.array(_join_canonical_lines(lines)), paragraphs, lines)
    )
    texts = docs.select(document_key().alias("doc"), "text")
    with_lines = with_computed_columns(texts, {"lines": _canonical_lines()})
    digests = with_lines.select("doc", F.posexplode(segments)).select(
        "doc", (F.col("pos") == 0).alias("is_whole"), F.sha2("col", 256).alias("digest")
    )
    joined = join_lookup_table(
        digests,
        materialize(catalog_digests.distinct()),
        "digest",
        ["doc"],
        max_broadcast_bytes,
    )

    is_whole_text = F.col("is_whole")
    is_match = F.col("license").isNotNull()
    grouped = joined.filter(is_whole_text | is_match).groupBy("doc")
    doc_licenses = grouped.agg(
        F.min(F.when(is_whole_text, F.col("digest"))).alias("canonical_sha256"),
        F.min(F.when(is_whole_text, F.col("license"))).alias("whole_text_license"),
        F.collect_set(F.when(is_match, F.struct("license", "category"))).alias(
            "stated"
        ),
    )
    explicit_licenses = F.filter(
        "stated", lambda entry: entry.license != ALL_RIGHTS_RESERVED
    )
    effective_licenses = F.when(
        F.size(explicit_licenses) > 0, explicit_licenses
    ).otherwise(F.col("stated"))
    return doc_licenses.select(
        "doc.doc_id",
        "canonical_sha256",
        "whole_text_license",
        F.sort_array(F.array_distinct(effective_licenses["license"])).alias("licenses"),
        _strictest_category(effective_licenses["category"]).alias("category"),
    )


def compute_license_digests(catalog: DataFrame) -> DataFrame:
    """Return the canonical `digest`, `license` and `category` of each named, non-empty entry."""
    named_entries = catalog.filter("license IS NOT NULL").select(
        "license", "category", "text"
    )
    canonical_text = _join_canonical_lines(F.col("lines"))
    valid_entries = with_computed_columns(
        named_entries, {"lines": _canonical_lines()}
    ).filter(canonical_text != "")
    return valid_entries.select(
        F.sha2(canonical_text, 256).alias("digest"), "license", "category"
    )


def _strictest_category(categories: Column) -> Column:
    precedence = F.lit(list(reversed(CATEGORIES)))
    ranked = F.transform(
        F.array_compact(categories),
        lambda name: F.struct(
            F.array_position(precedence, name).alias("rank"), name.alias("name")
        ),
    )
    return F.array_min(ranked)["name"]


def _canonical_lines() -> Column:
    """Normalize each line to lowercase letters and digits with canonical spellings.

    Copyright lines become empty strings.
    """
    spellings = typed_literal(EQUIVALENT_SPELLINGS, "map<string, string>")

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        without_marker = F.regexp_replace(line, LIST_MARKER_PATTERN, "")
        words = F.regexp_extract_all(without_marker, F.lit(r"[\p{L}\p{N}]+|&"), 0)
        return F.when(line.rlike(COPYRIGHT_LINE_PATTERN), "").otherwise(
            F.concat_ws("", F.transform(words, normalize_spelling))
        )

    return F.transform(F.split(F.lower(text_or_empty()), "\n"), normalize_line)


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines into one string.

    'All rights reserved' is dropped like a copyright line unless it is the only content.
    """
    body = F.concat_ws("", F.array_remove(lines, "allrightsreserved"))
    return F.when(body == "", F.concat_ws("", lines)).otherwise(body)
