"""Document quality classifier using boosted trees over document-level text features.

Features are computed on the executors. The model is trained on a bounded sample of labelled
documents, and its arrays (a few kilobytes) are serialized with the scoring tasks. Scoring is a
single pass without a shuffle and reads only the text column.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.llm import blocks
from chatbazaar.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from chatbazaar.llm.shingles import build_hashed_shingle_sets, split_words

MAX_TRAINING_ROWS = 200_000

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    "bytes",
    "words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "distinct_triples",
    *BYTE_CLASSES,
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a model to predict `labels` (`doc_id`, `quality` of 0 or 1) from document text.

    If there are more than `max_training_rows` labelled ids, they are sampled by id hash down to
    approximately that many, never more. Labels that are null, not 0 or 1, conflicting, or without a
    matching document are ignored. Each id is used once. With no training data, the model always
    predicts 0.5.
    """
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit("training"), "doc_id"), 11) / 2**53
    )
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
    )
    sample = valid_labels.filter(
        sample_key * valid_labels.count() < max_training_rows
    ).drop("highest")

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())

    examples = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(sample.orderBy(sample_key).limit(max_training_rows)), "doc_id"
        )
        .select("doc_id", "label", featurize("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_boosted_trees(
        features.reshape(-1, len(FEATURE_NAMES)), examples["label"].to_numpy(), settings
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability of high quality. Null text is scored as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    return docs.withColumn("score", score("text"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in `FEATURE_NAMES` order. Ratios with a zero denominator are 0."""
    return np.concatenate(
        [
            _extract_block_features(texts[block])
            for block in blocks.split_into_blocks(texts)
        ]
    )


def _extract_block_features(texts: pa.Array) -> np.ndarray:
    data, offsets = blocks.flatten_text_bytes(texts)
    sizes = np.diff(offsets)
    words = split_words(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = (
        byte_counts[:, list(class_bytes)].sum(axis=1)
        for class_bytes in BYTE_CLASSES.values()
    )
    text_ids = blocks.segment_ids(words.counts)
    lengths = words.lengths
    word_metrics = (lengths, lengths <= SHORT_WORD_BYTES, lengths >= LONG_WORD_BYTES)
    metric_totals = [
        np.bincount(text_ids, metric, len(sizes)) for metric in word_metrics
    ]
    distinct_counts = build_hashed_shingle_sets(words, 1).sizes
    columns = [
        sizes,
        words.counts,
        *(
            total / np.maximum(words.counts, 1)
            for total in (*metric_totals, distinct_counts)
        ),
        build_hashed_shingle_sets(words, 3).sizes / np.maximum(words.counts - 2, 1),
        *(total / np.maximum(sizes, 1) for total in class_counts),
    ]
    return np.column_stack(columns)
