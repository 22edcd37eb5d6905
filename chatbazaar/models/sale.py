"""Predict a listing's sale probability from features available when it is posted.

Buyers react to price relative to similar items, so the price model runs first and a logistic
regression is then fitted on the markup and the listing's presentation features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatbazaar.analytics.marketplace import is_sold
from chatbazaar.functions.jsontext import parse_string_array
from chatbazaar.functions.numbers import or_zero
from chatbazaar.models import price, training
from chatbazaar.scratch import materialize

# Default clipping bound for the markup, the log ratio of listed price to expected price.
MAX_MARK_UP = 2.0
# Scores are binned at this resolution to bound the number of points on the ROC curve.
ROC_STEPS = 10_000

_PRESENTATION_FEATURES = ("images", "negotiable", "description_length")


def predict_sales(
    listings: DataFrame,
    model_dir: str,
    train_before: date = training.TRAIN_BEFORE,
    trim_fraction: float = price.TRIM_FRACTION,
    max_mark_up: float = MAX_MARK_UP,
) -> DataFrame:
    """Train on listings created before `train_before`, score all, and report test ROC AUC."""
    examples = materialize(
        with_features(listings).select(
            F.col("id").alias("item_id"),
            training.time_split(train_before).alias("split"),
            F.coalesce(is_sold(), F.lit(False)).alias("is_sold"),
            "tokens",
            "log_price",
            *_PRESENTATION_FEATURES,
        )
    )
    train_df = training.filter_split(examples, "train").withColumn(
        "label", F.col("is_sold").cast("int")
    )
    if train_df.isEmpty():
        scored = examples.withColumn("sale_probability", F.lit(None).cast("double"))
    else:
        stages, train_df = price.build_base_price_stages(train_df, trim_fraction)
        bound = f"double('{float(max_mark_up)}')"
        mark_up = f"least(greatest(log_price - usual_log_price, -{bound}), {bound})"
        stages += [
            SQLTransformer(statement=f"SELECT *, {mark_up} AS mark_up FROM __THIS__"),
            VectorAssembler(
                inputCols=["mark_up", *_PRESENTATION_FEATURES], outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=1e-4, maxIter=30, tol=1e-5),
        ]
        scored = score(training.fit_and_save(stages, train_df, model_dir), examples)
    scored = materialize(
        scored.select("item_id", "split", "is_sold", "sale_probability")
    )
    metrics = _compute_roc_auc(training.filter_split(scored, "test")).first().asDict()
    training.report_metrics(listings.sparkSession, model_dir, **metrics)
    return scored


def with_features(listings: DataFrame) -> DataFrame:
    """Add the price model's features and the listing presentation features."""
    image_count = or_zero(F.array_size(parse_string_array(F.col("image_urls"))))
    return price.with_features(listings).withColumns(
        {
            "images": image_count,
            "negotiable": F.coalesce("is_negotiable", F.lit(True)).cast("int"),
            "description_length": F.log1p(or_zero(F.length("description"))),
        }
    )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `sale_probability` to the result of `with_features`."""
    probability = vector_to_array(F.col("probability"))[1].alias("sale_probability")
    return model.transform(features_df).select(*features_df.columns, probability)


def _compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability a sold listing outscores an unsold one (ties count half)."""
    bins = scored.groupBy(
        F.floor(F.col("sale_probability") * ROC_STEPS).alias("step")
    ).agg(
        F.count_if("is_sold").alias("sold"),
        F.count_if(~F.col("is_sold")).alias("unsold"),
    )
    negatives_below = F.sum("unsold").over(Window.orderBy("step")) - F.col("unsold") / 2
    concordant_pairs = F.sum(F.col("sold") * F.col("outscored"))
    return bins.withColumn("outscored", negatives_below).agg(
        or_zero(F.sum(F.col("sold") + F.col("unsold"))).alias("test_rows"),
        F.try_divide(
            F.try_divide(concordant_pairs, F.sum("sold")), F.sum("unsold")
        ).alias("roc_area"),
    )
