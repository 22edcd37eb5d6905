"""Shared training utilities: time-based splits, text features, and model and metric storage."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.files import Folder
from chatbazaar.functions.times import start_of_day

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2024, 10, 1)
METRICS_FILE = "quality.json"


def time_split(train_before: date) -> Column:
    """Label rows created before the cutoff 'train', and all others, including undated, 'test'."""
    return F.when(F.col("created_at") < start_of_day(train_before), "train").otherwise(
        "test"
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def words(column: str) -> Column:
    """Tokenize the full text into distinct lowercase words, each prefixed with the column name."""
    text = F.lower(F.coalesce(column, F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    return F.transform(tokens, lambda token: F.concat(F.lit(f"{column}:"), token))


def categorical_token(column: str) -> Column:
    """Encode a categorical value as a single-token array, treating null as its own category."""
    return F.array(F.concat_ws("=", F.lit(column), F.col(column).cast("string")))


def fit_and_save(stages: list, train_df: DataFrame, model_dir: str) -> PipelineModel:
    """Fit, save and reload the pipeline so that scoring always uses the persisted model."""
    Pipeline(stages=stages).fit(train_df).save(f"{model_dir}/model")
    return load_model(model_dir)


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log a model's holdout metrics and save them in the model directory."""
    log.info("quality of %s: %s", model_dir, metrics)
    if not Folder(spark, model_dir).create_text(METRICS_FILE, json.dumps(metrics)):
        raise FileExistsError(f"{model_dir} already holds a model's figures")


def read_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the metrics saved by `report_metrics`, used to decide whether to deploy a model."""
    return json.loads(Folder(spark, model_dir).read_text(METRICS_FILE))
