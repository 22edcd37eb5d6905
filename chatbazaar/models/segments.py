"""K-means segmentation of users by chat and selling activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import or_zero
from chatbazaar.scratch import materialize
from chatbazaar.session import run_concurrently

COUNT_COLUMNS = ("n_messages", "n_chats", "n_days", "n_listings")
NUM_SEGMENTS = 5
# k-means converges to a local optimum, so fit with this many seeds and keep the best model.
NUM_KMEANS_RUNS = 4


def activity_counts(
    users: DataFrame, message_counts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for each user, given message counts by sender, chat and date."""
    chat_activity = message_counts.groupBy(F.col("sender_id").alias("id")).agg(
        F.sum("messages").alias("n_messages"),
        F.count_distinct("chat_id").alias("n_chats"),
        F.count_distinct("date").alias("n_days"),
    )
    listing_counts = listings.groupBy(F.col("seller_id").alias("id")).agg(
        F.count("*").alias("n_listings")
    )
    return (
        users.join(chat_activity, "id", "left")
        .join(listing_counts, "id", "left")
        .select(
            F.col("id").alias("user_id"),
            *(or_zero(name).alias(name) for name in COUNT_COLUMNS),
        )
    )


def segment_users(
    counts: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each user's `segment`, numbered from least to most active, and write a segment summary.

    The features are ln(1 + count). Many users share a feature vector, so k-means runs on the
    distinct vectors, weighted by user count.
    """
    counts = materialize(counts)
    points = materialize(
        counts.groupBy(*COUNT_COLUMNS).count().sortWithinPartitions(*COUNT_COLUMNS)
    )
    if points.limit(2).count() < 2:
        assigned = counts.withColumn("segment", F.lit(0))
    else:
        model = _fit_best_kmeans(_with_features(points), num_segments)
        model.save(f"{model_dir}/model")
        assigned = assign_segments(model, counts)
    means = (F.avg(F.log1p(name)).alias(f"mean_log_{name}") for name in COUNT_COLUMNS)
    summary = assigned.groupBy("segment").agg(F.count("*").alias("users"), *means)
    summary.write.parquet(f"{model_dir}/segments")
    return assigned


def assign_segments(model: KMeansModel, counts: DataFrame) -> DataFrame:
    """Add the nearest centroid's `segment` to rows of `COUNT_COLUMNS`; 0 is the least active."""
    activity = [float(centroid.sum()) for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = model.transform(_with_features(counts))
    return predictions.select(*counts.columns, segment.cast("int").alias("segment"))


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    estimators = (
        KMeans(k=num_segments, weightCol="count", maxIter=50, tol=0.01, seed=seed)
        for seed in range(NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )
