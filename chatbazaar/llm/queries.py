"""Reports that apply each corpus operator, with its production settings, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import or_zero
from chatbazaar.llm import (
    decontamination,
    divergence,
    license_scan,
    mixing,
    near_duplicates,
    quality_classifier,
    repeats,
    secret_scan,
    sharding,
    url_filter,
)
from chatbazaar.llm.corpus import read_table
from chatbazaar.llm.expressions import (
    typed_literal,
    document_key,
    total_span_length,
    text_or_empty,
    word_count,
)
from chatbazaar.scratch import materialize

NUM_SHARDS = 24
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
QUALITY_SCORE_THRESHOLD = 0.7
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with shards shuffled and balanced by byte size."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = sharding.assign_shards(records, shards, size=F.col("size"))
    # Balancing by byte size does not guarantee stable assignments when a shard is added.
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, divergence from reference text and keep flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    references = divergence.fit_reference_table(docs)
    return divergence.evaluate_quality(docs, references).drop("text", "lang")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_classifier.train_quality_model(
        docs, labels.filter(~held_out), max_training_rows=max_training_rows
    )
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 400, words: int = 50
) -> DataFrame:
    """Return per-document statistics from removing all repeated substrings of `length` bytes.

    Shorter repeats are kept regardless of their word count. `n_repeated_words` includes those too:
    it counts the input words in repeated sequences of `words` words, whether removed or not.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    keyed_docs = docs.withColumn("doc", document_key())
    deduplicated = repeats.remove_repeats(
        keyed_docs, repeats.find_repeats(docs, length)
    )
    with_digests = deduplicated.withColumn("kept_sha256", F.sha2("kept_bytes", 256))
    repeated_words = or_zero(total_span_length(F.col("word_spans"))).alias(
        "n_repeated_words"
    )
    return with_digests.join(
        repeats.find_repeated_words(docs, words), "doc", "left"
    ).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", repeated_words)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_secrets(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Locate secret assignments, access keys, and long hex or random strings in each document."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(docs, vocabulary, whole_matches=True)
    kinds = list(secret_scan.PATTERN_KINDS)
    pattern_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    counts = {
        kind: F.size("secrets") - F.size(F.array_remove("secrets.kind", kind))
        for kind in kinds
    }
    return scanned.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under `URL_RULES`, with the matching rule."""
    rules_array = typed_literal(
        URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
    )
    rules = spark.range(0, 1, 1, 1).select(F.inline(rules_array))
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = MIX_BUDGET
) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", mixing.fallback_id_text(), "source", size)
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE)
    plan = mixing.plan_mix(doc_sizes, weights, [budget], size=F.col("size"))
    return mixing.count_copies(doc_sizes, plan, budget).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
