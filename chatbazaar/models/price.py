"""Suggest asking prices using ridge regression of log price on title tokens and category."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.models import training
from chatbazaar.scratch import materialize

NUM_HASH_FEATURES = 2**15
# L2 penalty as a pseudo-count: each token's coefficient is shrunk as if the token had also
# appeared in this many typical listings.
PRIOR_LISTINGS = 5
# Fraction of each tail winsorised before fitting, to clip placeholder prices such as 99999999.99.
TRIM_FRACTION = 0.005
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 99_999_999.99


def suggest_prices(
    listings_df: DataFrame,
    model_dir: str,
    train_before: date = training.TRAIN_BEFORE,
    trim_fraction: float = TRIM_FRACTION,
) -> DataFrame:
    """Train on priced listings before the cut-off and score all listings.

    Reports the test error alongside that of a median-price baseline.
    """
    split = F.when(F.col("price") > 0, training.time_split(train_before)).otherwise(
        "unpriced"
    )
    features_df = materialize(
        with_features(listings_df).select(
            F.col("id").alias("item_id"), split.alias("split"), "log_price", "tokens"
        )
    )
    train_df = training.filter_split(features_df, "train")
    if train_df.isEmpty():
        scored_df = features_df.withColumn(
            "suggested_price", F.lit(None).cast("double")
        )
    else:
        model = training.fit_and_save(
            *build_base_price_stages(train_df, trim_fraction), model_dir
        )
        scored_df = score(model, features_df)
    scored_df = materialize(scored_df.drop("tokens"))

    median_log_price = train_df.agg(F.percentile_approx("log_price", 0.5)).first()[0]
    predictions = {
        "median_error": F.log("suggested_price"),
        "baseline_error": F.lit(median_log_price),
    }
    error_exprs = (
        F.percentile_approx(F.abs(prediction - F.col("log_price")), 0.5).alias(name)
        for name, prediction in predictions.items()
    )
    metrics_df = training.filter_split(scored_df, "test").agg(
        F.count("*").alias("test_rows"), *error_exprs
    )
    training.report_metrics(
        listings_df.sparkSession, model_dir, **metrics_df.first().asDict()
    )
    return scored_df.drop("log_price")


def with_features(listings_df: DataFrame) -> DataFrame:
    """Add the `tokens` (title words and category) and `log_price` columns."""
    tokens = F.concat(
        training.words("title"), training.categorical_token("category_id")
    )
    log_price = F.log(F.greatest(F.col("price").cast("double"), F.lit(LOWEST_PRICE)))
    return listings_df.withColumns({"tokens": tokens, "log_price": log_price})


def build_base_price_stages(
    train_df: DataFrame, trim_fraction: float
) -> tuple[list, DataFrame]:
    """Build the pipeline stages that predict `usual_log_price` from `tokens`.

    Returns the stages and `train_df` with the winsorised log price added as `target`.
    """
    bounds = F.percentile_approx("log_price", [trim_fraction, 1 - trim_fraction])
    row_count, (lower_bound, upper_bound) = train_df.agg(F.count("*"), bounds).first()
    target = F.least(F.greatest("log_price", F.lit(lower_bound)), F.lit(upper_bound))
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="hashed_tokens", numFeatures=NUM_HASH_FEATURES
        ),
        LinearRegression(
            featuresCol="hashed_tokens",
            labelCol="target",
            predictionCol="usual_log_price",
            regParam=PRIOR_LISTINGS / row_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=50,
            tol=1e-4,
        ),
    ]
    return stages, train_df.withColumn("target", target)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `suggested_price` to the result of `with_features`."""
    min_log_price = F.lit(math.log(LOWEST_PRICE))
    max_log_price = F.lit(math.log(HIGHEST_PRICE))
    suggested_price = F.exp(
        F.least(F.greatest("usual_log_price", min_log_price), max_log_price)
    )
    return model.transform(features_df).select(
        *features_df.columns, suggested_price.alias("suggested_price")
    )
