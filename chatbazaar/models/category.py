"""Predict a listing's category from its text using naive Bayes, which trains in a single pass."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.models import training
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize

NUM_HASH_FEATURES = 2**14
# Titles identify the item and descriptions are noisier, so title tokens count this many times.
TITLE_WEIGHT = 8


def predict_categories(
    listings_df: DataFrame,
    categories_df: DataFrame,
    model_dir: str,
    train_before: date = training.TRAIN_BEFORE,
) -> DataFrame:
    """Train on labelled listings before the cut-off, score all listings and report test accuracy."""
    category_lookup_df = categories_df.select(
        F.col("id").alias("category_id"), F.lit(True).alias("known")
    )
    split = F.when(F.col("known"), training.time_split(train_before)).otherwise(
        "unlabelled"
    )
    features_df = materialize(
        lookup_join(
            with_tokens(listings_df), category_lookup_df, "category_id", spread_by="id"
        ).select(
            F.col("id").alias("item_id"), split.alias("split"), "category_id", "tokens"
        )
    )
    train_df = training.filter_split(features_df, "train")
    if train_df.isEmpty():
        scored_df = features_df.withColumn(
            "predicted_category_id", F.lit(None).cast("bigint")
        )
    else:
        stages = [
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            NaiveBayes(),
        ]
        train_df = train_df.withColumn("category", F.col("category_id").cast("string"))
        scored_df = score(
            training.fit_and_save(stages, train_df, model_dir), features_df
        )
    scored_df = materialize(scored_df.drop("tokens"))
    is_correct = (F.col("predicted_category_id") == F.col("category_id")).cast("int")
    row_count, accuracy = (
        training.filter_split(scored_df, "test")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    training.report_metrics(
        listings_df.sparkSession, model_dir, test_rows=row_count, accuracy=accuracy
    )
    return scored_df.drop("category_id")


def with_tokens(listings_df: DataFrame) -> DataFrame:
    """Add a `tokens` column with the weighted title tokens and the description tokens."""
    title_tokens = F.flatten(F.array_repeat(training.words("title"), TITLE_WEIGHT))
    return listings_df.withColumn(
        "tokens", F.concat(title_tokens, training.words("description"))
    )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `predicted_category_id` to the result of `with_tokens`."""
    indexer, *scoring_stages = model.stages
    category_ids = F.lit(list(indexer.labels)).cast("array<bigint>")
    predicted_id = F.get(category_ids, F.col("prediction").cast("int"))
    scored_df = PipelineModel(scoring_stages).transform(features_df)
    return scored_df.select(
        *features_df.columns, predicted_id.alias("predicted_category_id")
    )
