"""Classify URLs as allowed or blocked using host and path rules.

Each URL is expanded into candidate rule keys: every host suffix combined with every path prefix,
limited to the lengths present in the rule list. The keys are looked up in a memory-mapped array of
sorted digests, so pages are classified map-side, without a shuffle, regardless of host skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm.digest_index import look_up, publish_index
from chatbazaar.llm.expressions import ascii_lower, bind, typed_literal
from chatbazaar.llm.frames import get_unused_column_names, with_computed_columns
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize

VERDICTS = ("allow", "block")
# Maximum on-disk index size per executor, enough for a few hundred million rules.
MAX_INDEX_BYTES = 16 << 30
# Per-entry overhead: a digest, two string offsets and a verdict.
_ENTRY_BYTES = 21
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The rule path must be null, empty or start with a slash.
    The longest rule takes precedence, then the longer host, then 'block'. If no rule matches, the
    verdict is `default`. Hosts are ASCII case-insensitive; paths are case-sensitive.

    A URL that is null or lacks '://' gets an empty host and path, and no rule. Rules with a missing
    host or an invalid path or verdict are ignored. Duplicate rows get the same verdict. If the
    index would exceed `max_index_bytes`, a shuffle join is used instead, with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"the default verdict must be one of {VERDICTS}, not {default!r}"
        )
    unique_rules = materialize(_deduplicate_rules(rules))
    index_bytes, host_depths, path_lengths = unique_rules.agg(
        F.coalesce(F.sum(F.octet_length("rule") + _ENTRY_BYTES), F.lit(0)),
        F.sort_array(F.collect_set("depth")),
        F.collect_set("path_length"),
    ).first()

    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed_pages = with_computed_columns(
        pages, {"host": ascii_lower(host), "path": path}
    )
    keys_col, verdicts_col, best_match_col = get_unused_column_names(
        parsed_pages, "keys", "answers", "best"
    )
    entries = unique_rules.select("rule", "verdict")
    candidates = _candidate_rules(host_depths, path_lengths)
    if index_bytes <= max_index_bytes:
        lookups = with_computed_columns(parsed_pages, {keys_col: candidates})
        lookup_results = lookups.withColumn(
            verdicts_col, look_up(publish_index(entries, index_bytes), F.col(keys_col))
        )
        rule_matches = F.transform(
            verdicts_col,
            lambda verdict, i: _build_rule_match(F.get(keys_col, i), i, verdict),
        )
        classified_pages = with_computed_columns(
            lookup_results, {best_match_col: F.array_max(rule_matches)}
        )
    else:
        lookups = (
            parsed_pages.select("host", "path")
            .distinct()
            .select("*", F.posexplode(candidates))
        )
        lookups = lookups.withColumnRenamed("col", "rule")
        lookup_results = lookup_join(
            lookups, entries, "rule", spread_by=["host", "path"], how="inner"
        )
        rule_match = _build_rule_match(F.col("rule"), F.col("pos"), F.col("verdict"))
        best_matches = lookup_results.groupBy("host", "path").agg(
            F.max(rule_match).alias(best_match_col)
        )
        classified_pages = lookup_join(
            parsed_pages, best_matches, ["host", "path"], spread_by=[]
        )
    verdict = F.coalesce(F.col(best_match_col)["verdict"], F.lit(default))
    return classified_pages.withColumns(
        {"rule": F.col(best_match_col)["rule"], "verdict": verdict}
    ).drop(keys_col, verdicts_col, best_match_col)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"^[^/]+\z")
        & path.rlike(r"^(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    grouped_rules = rules.filter(is_valid).groupBy(
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )
    return grouped_rules.agg(F.max("verdict").alias("verdict"))


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Return the rule keys that could match `host` and `path`, from shortest host to longest."""
    host, path = F.col("host"), F.col("path")
    host_depths, path_lengths = (
        typed_literal(values, "array<int>") for values in (host_depths, path_lengths)
    )
    host_suffixes = F.transform(
        host_depths, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    path_prefixes = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n)
    )

    def build_rule_keys(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(host_suffixes),
            lambda suffix: F.transform(
                prefixes, lambda prefix: F.concat(suffix, prefix)
            ),
        )

    return F.flatten(bind(path_prefixes, build_rule_keys))


def _build_rule_match(rule: Column, position: Column, verdict: Column) -> Column:
    """Build a match struct that sorts by increasing precedence, or null if `verdict` is null."""
    sort_fields = (F.length(rule).alias("length"), position.alias("position"))
    return F.when(
        verdict.isNotNull(),
        F.struct(*sort_fields, rule.alias("rule"), verdict.alias("verdict")),
    )
