"""Graph reports computed from the operational tables at `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatbazaar.analytics.conversations import find_replies
from chatbazaar.analytics.tallies import count_distinct_messages
from chatbazaar.graph import communities, contacts
from chatbazaar.graph.influence import compute_pagerank
from chatbazaar.sources.tables import Tables, open_tables


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by private chats.

    Each user gets their component's size and id, which is its lowest user id. Users without a
    private chat are singletons. Memberships that reference missing users or chats are ignored.
    """
    tables = open_tables(spark, data_dir)
    return contacts.find_user_components(
        tables.users, _load_memberships(tables, "private")
    )


def seller_reach_hops(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Compute each user's hop distance to the nearest of the top `n` sellers; null if unreachable.

    Measures word-of-mouth reach. The top sellers are the users with the most sold listings and are
    at 0 hops. Members of the same group are one hop apart. Ties for the nearest seller are broken
    by lowest id.
    """
    tables = open_tables(spark, data_dir)
    sellers = contacts.get_top_seller_ids(tables.users, tables.listings, n)
    distances = contacts.compute_hop_distances(
        sellers, _load_memberships(tables, "group")
    )
    all_users = contacts.select_user_ids(tables.users).join(
        distances, "user_id", "left"
    )
    return all_users.withColumnRenamed("source", "nearest_seller_id")


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders by the replies they receive from other influential senders.

    Runs ten iterations of PageRank, treating each reply as an edge from its sender to the author of
    the previous message. All senders of visible messages with a timestamp are included, and their
    scores sum to 1.
    """
    tables = open_tables(spark, data_dir)
    senders = tables.visible_copies.dropna(subset="sent_at")
    return compute_pagerank(senders, find_replies(tables.visible_messages))


def user_communities(
    spark: SparkSession,
    data_dir: str,
    labels_per_node: int = communities.LABELS_PER_NODE,
    min_gain: float = communities.MIN_MODULARITY_GAIN,
) -> DataFrame:
    """Assign each user to a community of users who share many chats, and report its size.

    Unlike connected components, which a single edge can merge, communities follow edge density.
    All chat types are included, with large chats down-weighted. A community's id is its lowest user
    id. Detection stops when an iteration improves modularity by at most `min_gain`. A higher
    `labels_per_node` gives fewer, larger communities.
    """
    tables = open_tables(spark, data_dir)
    users = contacts.select_user_ids(tables.users)
    memberships = _load_memberships(tables)
    return communities.detect_user_communities(
        users, memberships, labels_per_node, min_gain
    )


def community_activity(
    spark: SparkSession,
    data_dir: str,
    labels_per_node: int = communities.LABELS_PER_NODE,
    min_gain: float = communities.MIN_MODULARITY_GAIN,
) -> DataFrame:
    """Aggregate messages, listings and sales per community.

    For each community from `user_communities`, reports the member, sender and seller counts, and
    the members' message, listing and sales totals across all chats.
    """
    tables = open_tables(spark, data_dir)
    message_counts = count_distinct_messages(tables.visible_copies, "sender_id")
    assignments = user_communities(spark, data_dir, labels_per_node, min_gain)
    return communities.aggregate_community_activity(
        assignments, message_counts, tables.listings
    )


def _load_memberships(tables: Tables, chat_type: str | None = None) -> DataFrame:
    return contacts.filter_valid_memberships(
        tables.chat_members, tables.users, tables.chats, chat_type
    )
