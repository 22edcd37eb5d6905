"""Community detection on the user-chat membership graph, and per-community reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.analytics.marketplace import aggregate_listings
from chatbazaar.functions.numbers import to_money_total, or_zero
from chatbazaar.graph.ballots import BipartiteSide
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import with_row_numbers
from chatbazaar.scratch import materialize, materialize_and_clean_up

LABELS_PER_NODE = 3
MIN_MODULARITY_GAIN = 0.001
# Edges of a user or chat above this degree are down-weighted in proportion to that degree.
CLOSE_KNIT_SIZE = 50
# Target number of edges a task aggregates in memory, and the minimum that justifies a task.
EDGES_PER_TASK = 250_000
_MIN_EDGES_PER_TASK = 50_000


def propagate_labels(
    memberships: DataFrame,
    labels_per_node: int = LABELS_PER_NODE,
    min_gain: float = MIN_MODULARITY_GAIN,
    task_ties: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign one `label` to every user in `memberships`, which should be materialized.

    Every chat starts with its own label. Users and chats then alternately adopt the labels their
    neighbours vote for, and split their own votes among their top labels. Keeping several labels
    lets overlapping chats merge, whereas a single label would leave each chat isolated. Votes are
    scaled by edge weight so that a huge public group does not merge all communities.

    Stops when an iteration improves `modularity` by at most `min_gain`, and returns the labels from
    the best iteration. A higher `labels_per_node` gives fewer, larger communities. `task_ties` is
    the target number of edges per task; it only affects partitioning, never the result.

    See Gregory, "Finding overlapping communities in networks by label propagation" (2010).
    """

    def compute_labels() -> DataFrame:
        chat_degrees = memberships.groupBy("chat_id").agg(
            F.count("*").alias("chat_ties")
        )
        # Tied votes go to the lower index, so order by hash to avoid favouring older chats.
        chats = with_row_numbers(chat_degrees, [F.xxhash64("chat_id"), "chat_id"])
        chats = chats.selectExpr("chat_id", "position AS chat", "chat_ties")
        labels = _run_label_propagation(
            _ties(memberships, chats), labels_per_node, min_gain, task_ties
        )
        labels = materialize(labels.toDF("user_id", "chat"))
        joined = lookup_join(
            labels, chats, "chat", spread_by="user_id", broadcast=False
        )
        return joined.select("user_id", F.col("chat_id").alias("label"))

    return materialize_and_clean_up(memberships.sparkSession, compute_labels)


def modularity(memberships: DataFrame) -> float:
    """Return the fraction of intra-community memberships minus the fraction expected by chance.

    Rows have a `chat_id` and the member's `label`. Each chat is assigned its best-scoring label.
    The input may be pre-aggregated to one row per chat and label, with the member count in
    `members` and the chat's total in `of_chat`.
    """
    counts = memberships
    # Use sort-merge joins: chats and labels grow with the graph, and broadcasts go via the driver.
    if not {"members", "of_chat"} <= set(counts.columns):
        counts = counts.groupBy("chat_id", "label").agg(F.count("*").alias("members"))
        chat_sizes = counts.groupBy("chat_id").agg(F.sum("members").alias("of_chat"))
        counts = counts.join(chat_sizes.hint("merge"), "chat_id")
    label_sizes = counts.groupBy("label").agg(F.sum("members").alias("of_label"))
    total = counts.agg(F.sum("members")).scalar()
    surplus = F.col("members") - F.col("of_chat") * (F.col("of_label") / total)
    candidates = counts.join(label_sizes.hint("merge"), "label")
    best_per_chat = candidates.groupBy("chat_id", "of_chat").agg(
        F.max(surplus).alias("surplus")
    )
    # Round so that floating-point summation order cannot affect the convergence check.
    return round(
        best_per_chat.agg(F.sum("surplus") / F.sum("of_chat")).first()[0] or 0.0, 9
    )


def detect_user_communities(
    user_ids: DataFrame,
    memberships: DataFrame,
    labels_per_node: int = LABELS_PER_NODE,
    min_gain: float = MIN_MODULARITY_GAIN,
) -> DataFrame:
    """Return each user's community, keyed by its lowest user id. Isolated users are singletons."""
    edges = materialize(memberships.select("user_id", "chat_id"))
    labels = propagate_labels(edges, labels_per_node, min_gain)
    communities = labels.groupBy("label").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    assignments = lookup_join(
        labels, communities, "label", spread_by="user_id", broadcast=False
    )
    return user_ids.join(assignments.hint("merge"), "user_id", "left").select(
        "user_id",
        F.coalesce("community_id", "user_id").alias("community_id"),
        F.coalesce("community_size", F.lit(1)).alias("community_size"),
    )


def aggregate_community_activity(
    communities: DataFrame, message_counts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate member, message, listing and sales totals per community."""
    sender_totals = message_counts.groupBy(F.col("sender_id").alias("user_id")).agg(
        F.sum("messages").alias("sent")
    )
    seller_totals = aggregate_listings(listings, "seller_id").withColumnRenamed(
        "seller_id", "user_id"
    )
    return (
        communities.join(sender_totals, "user_id", "left")
        .join(seller_totals, "user_id", "left")
        .groupBy("community_id")
        .agg(
            F.count("*").alias("members"),
            F.count("sent").alias("senders"),
            or_zero(F.sum("sent")).alias("total_messages"),
            F.count("total_items").alias("sellers"),
            or_zero(F.sum("total_items")).alias("total_items"),
            or_zero(F.sum("sold_items")).alias("sold_items"),
            to_money_total(F.sum("sold_value")).alias("total_revenue"),
        )
    )


def _ties(memberships: DataFrame, chats: DataFrame) -> DataFrame:
    """Build one edge per membership: `user`, `chat` index, node degrees and weight (`strength`)."""
    user_degrees = memberships.groupBy("user_id").agg(F.count("*").alias("user_ties"))
    high_degree_users = materialize(
        user_degrees.filter(F.col("user_ties") > CLOSE_KNIT_SIZE)
    )
    pairs = memberships.select("user_id", "chat_id").dropna()
    edges = lookup_join(pairs, high_degree_users, "user_id", spread_by="chat_id")
    edges = lookup_join(
        edges, chats, "chat_id", spread_by="user_id", profile=pairs, broadcast=False
    )
    degree_cols = ("user_ties", "chat_ties")
    user_weight, chat_weight = (
        F.least(CLOSE_KNIT_SIZE / F.col(name), F.lit(1.0)) for name in degree_cols
    )
    weight = (user_weight * chat_weight).alias("strength")
    return materialize(
        edges.select(F.col("user_id").alias("user"), "chat", *degree_cols, weight)
    )


def _run_label_propagation(
    edges: DataFrame, labels_per_node: int, min_gain: float, task_ties: int
) -> DataFrame:
    """Return each user's label from the iteration with the highest modularity."""
    num_tasks = _compute_task_count(edges, task_ties)
    users, chats = (
        BipartiteSide(
            node_col, _hubs(edges, node_col, task_ties), labels_per_node, num_tasks
        )
        for node_col in ("user", "chat")
    )
    initial_votes = users.first_ballots(edges.select("*", users.task(), chats.task()))
    # In the first pass a chat's own label is just its vote coming back, so it is only a fallback.
    votes = materialize(chats.answer(users.answer(initial_votes), mute_echo=True))
    best_votes, best_score = None, -1.0
    while True:
        next_votes = materialize(chats.answer(users.answer(votes), count=True))
        score = modularity(next_votes.dropna(subset="members"))
        if best_votes is not None and score - best_score <= max(min_gain, 0):
            return users.winners(votes if score > best_score else best_votes)
        best_votes = votes
        best_score = score
        votes = next_votes


def _compute_task_count(edges: DataFrame, task_ties: int) -> int:
    """Return the task count, rounded up to a multiple of the cores if there are enough edges."""
    num_edges = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(num_edges / task_ties)
    return max(
        1,
        min_tasks,
        min(num_edges // _MIN_EDGES_PER_TASK, cores * math.ceil(min_tasks / cores)),
    )


def _hubs(edges: DataFrame, node_col: str, task_ties: int) -> list[int]:
    """Collect the nodes whose degree exceeds half of `task_ties`; at most two exist per task."""
    hubs = (
        edges.filter(F.col(f"{node_col}_ties") > task_ties // 2)
        .select(node_col)
        .distinct()
    )
    return [hub for (hub,) in hubs.collect()]
