"""Recommend group chats by popularity in a user's community, falling back to global popularity.

Avoids a cross join of users and chats. For a user in k groups, the top n + k ranks contain n new
groups, so the user is joined only to those ranks and the cost scales with the membership count.
Tables with a row per user, chat or membership use shuffle joins, so none is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.times import start_of_day
from chatbazaar.graph.communities import propagate_labels
from chatbazaar.models import training
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join, chain_lookup_joins
from chatbazaar.operators.ordering import (
    collect_by_position,
    with_row_numbers,
    top_n_per_group,
)
from chatbazaar.scratch import materialize

NUM_RECOMMENDATIONS = 10

# A function that takes memberships and returns each user's community `label`.
Labeller = Callable[[DataFrame], DataFrame]


def recommend_and_evaluate(
    memberships_df: DataFrame,
    model_dir: str,
    train_before: date = training.TRAIN_BEFORE,
    label: Labeller = propagate_labels,
) -> DataFrame:
    """Recommend from undated and pre-cut-off memberships, and report the holdout hit rate."""
    is_held_out = F.coalesce(
        F.col("joined_at") >= start_of_day(train_before), F.lit(False)
    )
    split_df = materialize(
        memberships_df.select("user_id", "chat_id", is_held_out.alias("held_out"))
    )
    train_df = split_df.filter("NOT held_out").drop("held_out")
    recommendations_df = materialize(recommend(train_df, label=label))
    evaluation_df = chain_lookup_joins(
        split_df.filter("held_out"),
        [
            ("chat_id", train_df.select("chat_id").distinct()),
            ("user_id", recommendations_df),
        ],
        spread_by=["user_id", "chat_id"],
        how="inner",
        broadcast=False,
    )
    has_hit = F.max(F.array_contains("recommended", F.col("chat_id")).cast("int"))
    user_hits_df = evaluation_df.groupBy("user_id").agg(has_hit.alias("hit"))
    user_count, hit_rate = user_hits_df.agg(F.count("*"), F.avg("hit")).first()
    training.report_metrics(
        memberships_df.sparkSession, model_dir, test_users=user_count, hit_rate=hit_rate
    )
    return recommendations_df


def recommend(
    memberships_df: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    label: Labeller = propagate_labels,
) -> DataFrame:
    """Return each member's top `n` unjoined groups in rank order, or all of them if fewer exist."""
    labels_df = label(memberships_df)
    users_df = memberships_df.groupBy("user_id").agg(F.count("*").alias("known_groups"))
    users_df = materialize(users_df.join(labels_df.hint("merge"), "user_id"))
    max_rank = (users_df.agg(F.max("known_groups")).first()[0] or 0) + n
    candidate_ranks = F.sequence(F.lit(1), F.col("known_groups") + n)
    user_ranks_df = users_df.select(
        "user_id", "label", F.explode(candidate_ranks).alias("place")
    )
    labelled_df = lookup_join(
        memberships_df, labels_df, "user_id", spread_by="chat_id", broadcast=False
    )

    def generate_candidates(tier: int, partition_by: list[str]) -> DataFrame:
        popularity_df = labelled_df.groupBy(*partition_by, "chat_id").count()
        ranked_df = with_row_numbers(
            popularity_df, [F.desc("count"), "chat_id"], partition_by
        ).select(*partition_by, F.col("position").alias("place"), "chat_id")
        top_chats_df = materialize(ranked_df.filter(F.col("place") <= max_rank))
        join_keys = [*partition_by, "place"]
        candidates_df = lookup_join(
            user_ranks_df,
            top_chats_df,
            join_keys,
            spread_by="user_id",
            how="inner",
            broadcast=not partition_by,
        )
        overall_rank = F.col("place").cast("bigint") + tier * max_rank
        return candidates_df.select("user_id", "chat_id", overall_rank.alias("merit"))

    eligible_df = (
        union_by_name([generate_candidates(0, ["label"]), generate_candidates(1, [])])
        .groupBy("user_id", "chat_id")
        .agg(F.min("merit").alias("merit"))
        .join(memberships_df.hint("merge"), ["user_id", "chat_id"], "left_anti")
    )
    recommendations_df = (
        top_n_per_group(eligible_df, ["user_id"], ["merit"], n)
        .groupBy("user_id")
        .agg(collect_by_position("chat_id").alias("recommended"))
    )
    return users_df.join(recommendations_df.hint("merge"), "user_id", "left").select(
        "user_id",
        "known_groups",
        F.coalesce("recommended", F.array()).alias("recommended"),
    )
