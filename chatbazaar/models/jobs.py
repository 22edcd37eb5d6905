"""Jobs that train a model on the operational tables, save it to `model_dir` and return scores."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.analytics.tallies import count_distinct_messages
from chatbazaar.graph import communities
from chatbazaar.graph.contacts import filter_valid_memberships
from chatbazaar.models import category, groups, price, sale, segments
from chatbazaar.models.training import TRAIN_BEFORE
from chatbazaar.scratch import scratch_path
from chatbazaar.sources.tables import open_tables


def predict_listing_category(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict a category for every listing so that reports can include uncategorised ones.

    Trains naive Bayes on title and description tokens. For listings with a known category, `split`
    is 'train' if they predate `train_before` and 'test' otherwise; all other listings are
    'unlabelled'. Reports the test accuracy.
    """
    tables = open_tables(spark, data_dir)
    return category.predict_categories(
        tables.listings,
        tables.categories,
        _resolve_model_dir(spark, model_dir),
        train_before,
    )


def predict_listing_sale(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    trimmed_share: float = price.TRIM_FRACTION,
    max_mark_up: float = sale.MAX_MARK_UP,
) -> DataFrame:
    """Predict each listing's sale probability from features available at posting time.

    Uses logistic regression on the price relative to the item's expected price, photos,
    description length and whether the price is negotiable. Trains on listings that predate
    `train_before` and reports ROC AUC on the rest.

    The expected price is estimated as in `suggest_listing_price`. The log price ratio is clipped to
    +/- `max_mark_up` so that placeholder prices do not dominate; 'inf' disables clipping.
    """
    listings_df = open_tables(spark, data_dir).listings
    output_dir = _resolve_model_dir(spark, model_dir)
    return sale.predict_sales(
        listings_df, output_dir, train_before, trimmed_share, max_mark_up
    )


def suggest_listing_price(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    trimmed_share: float = price.TRIM_FRACTION,
) -> DataFrame:
    """Suggest an asking price for every listing based on its title and category.

    Trains on listings that predate `train_before`. Listings without a positive price are 'unpriced'
    and are only scored. Reports the median absolute log error on the test set, alongside a baseline
    that always predicts the median price. Training prices are winsorised by `trimmed_share` in each
    tail to limit the effect of placeholders such as 99999999.99; 0 disables this.
    """
    listings_df = open_tables(spark, data_dir).listings
    return price.suggest_prices(
        listings_df, _resolve_model_dir(spark, model_dir), train_before, trimmed_share
    )


def user_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster active users into five segments by chat and selling activity.

    Features are the log-transformed counts of messages, chats, active days and listings.
    Segment 0 is the least active. Segment means and sizes are saved alongside the model.
    """
    tables = open_tables(spark, data_dir)
    message_counts_df = count_distinct_messages(
        tables.visible_copies, "sender_id", "chat_id", "date"
    )
    activity_df = segments.activity_counts(
        tables.active_users, message_counts_df, tables.listings
    )
    return segments.segment_users(activity_df, _resolve_model_dir(spark, model_dir))


def recommend_group_chats(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    labels_per_node: int = communities.LABELS_PER_NODE,
    min_gain: float = communities.MIN_MODULARITY_GAIN,
) -> DataFrame:
    """Recommend ten group chats to every group member based on existing memberships.

    Groups the user has not joined are ranked by popularity in their community, then overall.
    Memberships on or after `train_before` are held out to report the hit rate: the fraction of
    users who later joined a recommended group. Communities are detected as in
    `detect_user_communities`.
    """
    tables = open_tables(spark, data_dir)
    memberships_df = filter_valid_memberships(
        tables.chat_members, tables.users, tables.chats, "group"
    )
    labeller = partial(
        communities.propagate_labels, labels_per_node=labels_per_node, min_gain=min_gain
    )
    return groups.recommend_and_evaluate(
        memberships_df, _resolve_model_dir(spark, model_dir), train_before, labeller
    )


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or scratch_path(spark, "model")
