"""Evaluate the models on held-out rows, independently of the metrics they report."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from chatbazaar.models import category, jobs, training
from chatbazaar.models.segments import COUNT_COLUMNS
from tests.support import (
    collect_dicts,
    create_df,
    run_sql,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

LISTING_MODELS = [
    jobs.predict_listing_category,
    jobs.predict_listing_sale,
    jobs.suggest_listing_price,
]


def train_and_score_listings(spark, job, data_dir, model_dir):
    scores = pd.DataFrame(collect_dicts(job(spark, data_dir, str(model_dir))))
    listings = pd.DataFrame(read_rows(data_dir, "marketplace_items"))
    assert sorted(scores.item_id) == sorted(listings.id)
    scored_listings = scores.merge(listings, left_on="item_id", right_on="id")
    train, test = (
        scored_listings[scored_listings.split == split] for split in ("train", "test")
    )
    assert (train.created_at < "2024-10-01").all() and not (
        test.created_at < "2024-10-01"
    ).any()
    return train, test, training.read_metrics(spark, str(model_dir))


def test_category_model_is_accurate_on_holdout(spark, large_dir, tmp_path):
    train, test, metrics = train_and_score_listings(
        spark, jobs.predict_listing_category, large_dir, tmp_path
    )
    accuracy = (test.predicted_category_id == test.category_id).mean()
    assert metrics == {"test_rows": len(test), "accuracy": pytest.approx(accuracy)}
    assert accuracy > 0.8
    assert set(test.predicted_category_id) <= set(train.category_id)

    listing = test.iloc[0]
    uppercase_df = create_df(
        spark,
        "title string, description string",
        [(listing.title.upper(), listing.description)],
    )
    rescored_df = category.score(
        training.load_model(str(tmp_path)), category.with_tokens(uppercase_df)
    )
    assert collect_sorted_tuples(rescored_df, "predicted_category_id") == [
        (listing.predicted_category_id,)
    ]


def test_sale_model_meets_holdout_auc_threshold_and_is_calibrated(
    spark, large_dir, tmp_path
):
    train, test, metrics = train_and_score_listings(
        spark, jobs.predict_listing_sale, large_dir, tmp_path
    )
    sold_count = test.is_sold.sum()
    unsold_count = (~test.is_sold).sum()
    auc = (
        test.sale_probability.rank()[test.is_sold].mean() - (sold_count + 1) / 2
    ) / unsold_count
    assert auc > 0.66
    assert metrics["roc_area"] == pytest.approx(auc, abs=1e-3)
    assert train.sale_probability.mean() == pytest.approx(
        train.is_sold.mean(), abs=0.005
    )


def test_suggested_prices_beat_median_baseline(spark, large_dir, tmp_path):
    train, test, metrics = train_and_score_listings(
        spark, jobs.suggest_listing_price, large_dir, tmp_path
    )
    model_error, baseline_error = (
        np.log(prediction / test.price.astype(float)).abs().median()
        for prediction in (test.suggested_price, train.price.astype(float).median())
    )
    assert model_error < 0.55 * baseline_error
    reported_errors = (metrics["median_error"], metrics["baseline_error"])
    assert reported_errors == pytest.approx((model_error, baseline_error), rel=0.02)


def test_holdout_labels_do_not_leak_into_category_predictions(
    spark, messy_dir, tmp_path
):
    listings = read_rows(messy_dir, "marketplace_items")
    predictions = collect_sorted_tuples(jobs.predict_listing_category(spark, messy_dir))
    holdout_ids = {item_id for item_id, split, _ in predictions if split == "test"}
    relabelled = [
        {**row, "category_id": 1} if row["id"] in holdout_ids else row
        for row in listings
    ]
    categories = read_rows(messy_dir, "marketplace_categories")
    data_dir = write_tables(
        tmp_path, marketplace_items=relabelled, marketplace_categories=categories
    )
    assert (
        holdout_ids
        and collect_sorted_tuples(jobs.predict_listing_category(spark, data_dir))
        == predictions
    )


@pytest.mark.parametrize("job", LISTING_MODELS)
class TestListingModelsOnAwkwardInput:
    def scores(self, spark, job, directory, listings):
        categories = [{"id": 1, "name": "Books"}]
        data_dir = write_tables(
            directory, marketplace_items=listings, marketplace_categories=categories
        )
        return [row[-1] for row in collect_sorted_tuples(job(spark, data_dir))]

    def test_all_messy_rows_get_finite_scores(
        self, spark, cluster_like, messy_dir, job
    ):
        scores = [row[-1] for row in collect_sorted_tuples(job(spark, messy_dir))]
        assert len(scores) == len(read_rows(messy_dir, "marketplace_items"))
        assert all(math.isfinite(score) for score in scores)

    def test_trains_on_single_example_with_empty_title(self, spark, tmp_path, job):
        example = {"id": 1, "title": "", "category_id": 1, "created_at": "2024-01-01"}
        assert all(
            map(math.isfinite, self.scores(spark, job, tmp_path, [example, {"id": 2}]))
        )

    def test_scores_are_null_without_training_data(self, spark, tmp_path, job):
        assert self.scores(spark, job, tmp_path, [{"id": 1, "category_id": 1}]) == [
            None
        ]


@pytest.mark.parametrize("size", ["tiny_dir", "small_dir", "large_dir"])
def test_segments_have_low_variance_and_centroids_are_stored(
    spark, request, tmp_path, size
):
    data_dir = request.getfixturevalue(size)
    segments_df = jobs.user_segments(spark, data_dir, str(tmp_path))
    expected = run_sql(
        data_dir,
        """SELECT u.id, count(DISTINCT m.id), count(DISTINCT chat_id),
            count(DISTINCT sent_at::DATE),
            (SELECT count(*) FROM marketplace_items WHERE seller_id = u.id)
        FROM users u LEFT JOIN messages m ON sender_id = u.id AND NOT is_deleted
        WHERE is_active GROUP BY u.id ORDER BY u.id""",
    )
    assert collect_sorted_tuples(segments_df, "user_id", *COUNT_COLUMNS) == [
        tuple(row.values()) for row in expected
    ]

    users = pd.DataFrame(collect_dicts(segments_df))
    features = np.log1p(users[list(COUNT_COLUMNS)].to_numpy())
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.97
    within_cluster_sse = ((features - centroids[users.segment]) ** 2).sum()
    assert within_cluster_sse <= 0.2 * ((features - features.mean(axis=0)) ** 2).sum()
    stored_segments = np.array(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "segments")))
    )
    assert stored_segments[:, 1].tolist() == np.bincount(users.segment).tolist()
    assert stored_segments[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("users", [0, 3])
def test_identical_users_share_one_segment(spark, tmp_path, users):
    data_dir = write_tables(
        tmp_path, users=[{"id": n, "is_active": True} for n in range(users)]
    )
    assert (
        collect_sorted_tuples(jobs.user_segments(spark, data_dir), "segment")
        == [(0,)] * users
    )


def get_validated_recommendations(spark, data_dir, model_dir):
    """Return the recommendations by user and the holdout hit rate.

    Assert that each list has the expected length and contains only distinct groups that the
    user had not joined before the training cutoff.
    """
    memberships = {False: defaultdict(set), True: defaultdict(set)}
    for row in run_sql(
        data_dir,
        """SELECT user_id, chat_id, coalesce(joined_at >= '2024-10-01', false) AS later
        FROM chat_members JOIN users ON users.id = user_id JOIN chats ON chats.id = chat_id
        WHERE chat_type = 'group'""",
    ):
        memberships[row["later"]][row["user_id"]].add(row["chat_id"])
    train = memberships[False]
    test = memberships[True]
    train_groups = set().union(*train.values())
    rows = collect_sorted_tuples(
        jobs.recommend_group_chats(spark, data_dir, str(model_dir))
    )
    assert [row[:2] for row in rows] == sorted(
        (user, len(chat_ids)) for user, chat_ids in train.items()
    )
    recommendations = {user: recommended for user, _, recommended in rows}
    for user, recommended in recommendations.items():
        candidates = train_groups - train[user]
        assert (
            len(recommended)
            == len(candidates & set(recommended))
            == min(10, len(candidates))
        )
    hits = [
        bool(test[user] & set(recommendations[user]))
        for user in recommendations
        if test[user] & train_groups
    ]
    return recommendations, sum(hits) / len(hits) if hits else None


def test_recommendations_meet_holdout_hit_rate_threshold(spark, large_dir, tmp_path):
    _, hit_rate = get_validated_recommendations(spark, large_dir, tmp_path)
    assert hit_rate > 0.3
    assert training.read_metrics(spark, str(tmp_path))["hit_rate"] == pytest.approx(
        hit_rate
    )


def test_holdout_memberships_do_not_leak_into_recommendations(
    spark, cluster_like, messy_dir, tmp_path
):
    train_memberships = run_sql(
        messy_dir,
        "FROM chat_members WHERE joined_at IS NULL OR joined_at < '2024-10-01'",
    )
    other_tables = {name: read_rows(messy_dir, name) for name in ("users", "chats")}
    train_only_dir = write_tables(
        tmp_path / "data", chat_members=train_memberships, **other_tables
    )
    recommendations, _ = get_validated_recommendations(
        spark, messy_dir, tmp_path / "all"
    )
    assert get_validated_recommendations(
        spark, train_only_dir, tmp_path / "earlier"
    ) == (recommendations, None)


def test_member_of_every_group_gets_no_recommendations(spark, tmp_path):
    members = [{"user_id": 1, "chat_id": 1}]
    data_dir = write_tables(
        tmp_path, users=[{"id": 1}], chats=[{"id": 1}], chat_members=members
    )
    assert collect_sorted_tuples(jobs.recommend_group_chats(spark, data_dir)) == [
        (1, 1, [])
    ]
