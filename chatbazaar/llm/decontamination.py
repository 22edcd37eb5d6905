"""Detect and remove benchmark contamination in training documents.

Word n-grams of the benchmark items are hashed into an index that is broadcast to the executors.
Each document n-gram probes the index during the scan, and matches are verified against the words
to rule out hash collisions. Only matches and one small row per document are shuffled, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import (
    ascii_lower,
    bind,
    document_key,
    complement_spans,
    merge_spans,
    total_span_length,
    text_or_empty,
    extract_words,
)
from chatbazaar.llm.frames import (
    MAX_BROADCAST_BYTES,
    join_findings,
    join_lookup_table,
    settle,
    get_unused_column_names,
)
from chatbazaar.scratch import materialize

# Non-alphanumeric ASCII characters separate words. Listing them individually lets the regex engine
# use a table lookup, whereas ranges would be checked sequentially.
SEPARATORS = "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find each document's n-gram overlap with the `benchmark` items (`item_id`, `text`).

    An n-gram is `window_words` consecutive words of an item, or all words of a shorter item, with
    ASCII letters lowercased. The result has `doc` (see `document_key`), `doc_id`, `n_words`,
    `n_hit`, the merged `spans` of matched words (0-based, end exclusive) and the `item_ids`, sorted
    as strings.

    Null or empty text has no words, in either input. Duplicate documents produce one row, and
    duplicate items count once. An item with a null id still matches but is omitted from `item_ids`.
    """
    index = materialize(_build_ngram_index(benchmark, window_words))
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    widths = widths or [window_words]
    tokenized = docs.select(
        document_key().alias("doc"), _normalized_words().alias("words")
    )
    doc_ngrams = _explode_ngrams(
        tokenized.withColumn("width", F.explode(F.lit(widths)))
    )
    item_ngrams = index.select(
        "digest", F.col("window").alias("item_window"), "item_ids"
    )
    joined = join_lookup_table(
        doc_ngrams, item_ngrams, "digest", ["doc", "start"], max_broadcast_bytes
    )

    is_match = F.col("window") == F.col("item_window")
    span = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    # Every document has a row at word 0; keep it so that clean documents appear in the result.
    findings = (
        joined.filter(is_match | (F.col("start") == 0))
        .groupBy("doc", "n_words")
        .agg(
            merge_spans(F.collect_set(F.when(is_match, span))).alias("spans"),
            F.flatten(F.collect_set(F.when(is_match, F.col("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    return findings.select(
        "doc",
        "doc.doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        "spans",
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    (key_col,) = get_unused_column_names(docs, "doc")
    contaminated = settle(
        findings.filter("n_hit > 0").select(F.col("doc").alias(key_col))
    )
    return join_findings(docs, document_key(), contaminated, "left_anti")


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows."""
    key_col, spans_col = get_unused_column_names(docs, "doc", "spans")
    contaminated = settle(
        findings.filter("n_hit > 0").select("doc", "spans").toDF(key_col, spans_col)
    )

    def concat_clean_tokens(tokens: Column) -> Column:
        clean_spans = complement_spans(F.col(spans_col), F.size(tokens))
        clean_slices = F.transform(
            clean_spans,
            lambda span: F.slice(tokens, span.start + 1, span.end - span.start),
        )
        return F.concat_ws("", F.flatten(clean_slices))

    prefix = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    clean_body = bind(
        extract_words(F.col("text"), f"[^{SEPARATORS}]+[{SEPARATORS}]*"),
        concat_clean_tokens,
    )
    text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        F.concat(prefix, clean_body)
    )
    return (
        join_findings(docs, document_key(), contaminated, "left")
        .withColumn("text", text)
        .drop(spans_col)
    )


def _build_ngram_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its `digest` and the items that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _normalized_words().alias("words")
    )
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    )
    grouped_ngrams = _explode_ngrams(with_width.filter("width > 0")).groupBy(
        "digest", "window", "width"
    )
    return grouped_ngrams.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into n-grams of size `width`, or one row with a null `window` if too few."""
    n_words, width = F.size("words"), F.col("width")
    starts = F.sequence(F.lit(0), F.greatest(n_words - width, F.lit(0)))
    return (
        df.withColumn("start", F.explode(starts))
        .withColumn(
            "window",
            F.when(n_words >= width, F.slice("words", F.col("start") + 1, width)),
        )
        .withColumns({"digest": F.xxhash64("window"), "n_words": n_words.cast("long")})
        .drop("words")
    )


def _normalized_words() -> Column:
    return extract_words(ascii_lower(text_or_empty()), f"[^{SEPARATORS}]+")
