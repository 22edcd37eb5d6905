"""Tests for the graph reports against reference algorithms and planted communities."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from chatbazaar.graph import communities, queries
from chatbazaar.session import overridden
from chatbazaar.sources.tables import open_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    collect_dicts,
    create_df,
    run_sql,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, small_dir, messy_dir):
    if request.param == "sample":
        return small_dir
    request.getfixturevalue("cluster_like")
    return messy_dir


def build_adjacency(data_dir, chat_type):
    rows = run_sql(
        data_dir,
        f"""SELECT list(user_id) AS members
        FROM chat_members JOIN users ON users.id = user_id JOIN chats ON chats.id = chat_id
        WHERE chat_type = '{chat_type}' GROUP BY chat_id""",
    )
    adjacency = {user["id"]: set() for user in read_rows(data_dir, "users")}
    for row in rows:
        for member in row["members"]:
            adjacency[member].update(row["members"])
    return adjacency


def compute_shortest_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbor in adjacency[user] - distances.keys():
            distances[neighbor] = distances[user] + 1
            queue.append(neighbor)
    return distances


def test_contact_components(spark, data_dir):
    adjacency = build_adjacency(data_dir, "private")
    expected = {}
    for user in sorted(adjacency):
        if user not in expected:
            component = compute_shortest_distances(adjacency, user)
            expected.update(
                {member: (member, user, len(component)) for member in component}
            )
    assert collect_sorted_tuples(queries.contact_components(spark, data_dir)) == sorted(
        expected.values()
    )


def test_seller_reach_hops(spark, data_dir):
    adjacency = build_adjacency(data_dir, "group")
    sellers = run_sql(
        data_dir,
        """SELECT seller_id FROM marketplace_items JOIN users ON users.id = seller_id
        WHERE status = 'sold' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10""",
    )
    hops = {
        row["seller_id"]: compute_shortest_distances(adjacency, row["seller_id"])
        for row in sellers
    }
    expected = [
        (
            user,
            *min(
                ((d[user], s) for s, d in hops.items() if user in d),
                default=(None, None),
            ),
        )
        for user in sorted(adjacency)
    ]
    assert collect_sorted_tuples(queries.seller_reach_hops(spark, data_dir)) == expected


def test_seller_reach_has_no_hop_limit(spark, tmp_path):
    length = 25
    data_dir = write_tables(
        tmp_path,
        users=[{"id": n} for n in range(length + 1)],
        chats=[{"id": n} for n in range(length)],
        chat_members=[
            {"chat_id": n, "user_id": n + end} for n in range(length) for end in (0, 1)
        ],
        marketplace_items=[{"id": 1, "seller_id": 0, "status": "sold"}],
    )
    assert collect_sorted_tuples(queries.seller_reach_hops(spark, data_dir)) == [
        (n, n, 0) for n in range(length + 1)
    ]


@pytest.mark.alone
def test_detects_planted_communities_despite_hub_chat(spark, tmp_path):
    rng = random.Random(0)
    clusters = [range(start, start + 40) for start in range(0, 240, 40)]
    groups = [rng.sample(cluster, 14) for cluster in clusters for _ in range(14)]
    groups += [rng.sample(range(240), 2) for _ in range(20)] + [range(240)]
    data_dir = write_tables(
        tmp_path,
        users=[{"id": n} for n in [*range(240), 999]],
        chats=[{"id": n} for n in range(len(groups))],
        chat_members=[
            {"chat_id": n, "user_id": u}
            for n, group in enumerate(groups)
            for u in group
        ],
    )
    actual = collect_sorted_tuples(queries.user_communities(spark, data_dir))
    assert actual[-1] == (999, 999, 1)
    top_labels = [
        Counter(actual[user][1] for user in cluster).most_common(1)[0]
        for cluster in clusters
    ]
    assert len({community for community, _ in top_labels}) == len(clusters)
    assert min(size for _, size in top_labels) >= 38
    with overridden(spark, CLUSTER_LIKE_CONF):
        assert (
            collect_sorted_tuples(queries.user_communities(spark, data_dir)) == actual
        )


@pytest.mark.alone
def test_label_propagation_stops_when_modularity_stops_improving(
    spark, small_dir, monkeypatch
):
    memberships_df = open_tables(spark, small_dir).chat_members
    scores = []
    original_modularity = communities.modularity

    def record_modularity(labelled_df):
        scores.append(original_modularity(labelled_df))
        return scores[-1]

    monkeypatch.setattr(communities, "modularity", record_modularity)
    labels_df = communities.propagate_labels(memberships_df)
    *gains, last_gain = (
        current - previous for previous, current in zip(scores, scores[1:])
    )
    assert min(gains) > communities.MIN_MODULARITY_GAIN >= last_gain
    assert original_modularity(memberships_df.join(labels_df, "user_id")) == max(scores)
    disjoint_df = create_df(
        spark, "chat_id bigint, label bigint", [(1, 1), (1, 1), (2, 2), (2, 2)]
    )
    assert original_modularity(disjoint_df) == 0.5


def test_sample_communities_have_high_modularity_and_cover_all_users(spark, small_dir):
    actual = collect_sorted_tuples(queries.user_communities(spark, small_dir))
    label_by_user = {user: label for user, label, _ in actual}
    sizes = Counter(label_by_user.values())
    assert sorted(label_by_user) == sorted(
        user["id"] for user in read_rows(small_dir, "users")
    )
    assert all(size == sizes[label] and label <= user for user, label, size in actual)

    label_counts_by_chat = defaultdict(Counter)
    for row in read_rows(small_dir, "chat_members"):
        label_counts_by_chat[row["chat_id"]][label_by_user.get(row["user_id"])] += 1
    overall = sum(label_counts_by_chat.values(), Counter())
    excess_over_expected = (
        max(
            n - counts.total() * overall[label] / overall.total()
            for label, n in counts.items()
        )
        for counts in label_counts_by_chat.values()
    )
    modularity = sum(excess_over_expected) / overall.total()
    assert modularity > 0.55

    messages = run_sql(
        small_dir, "SELECT DISTINCT id, sender_id FROM messages WHERE NOT is_deleted"
    )
    message_counts = Counter(label_by_user.get(row["sender_id"]) for row in messages)
    item_counts = Counter(
        label_by_user.get(r["seller_id"])
        for r in read_rows(small_dir, "marketplace_items")
    )
    assert {
        row["community_id"]: (row["members"], row["total_messages"], row["total_items"])
        for row in collect_dicts(queries.community_activity(spark, small_dir))
    } == {
        label: (size, message_counts[label], item_counts[label])
        for label, size in sizes.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.contact_components,
        queries.seller_reach_hops,
        queries.user_influence_rank,
        queries.community_activity,
    ],
)
def test_empty_tables_produce_empty_reports(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


def reference_label_propagation(edges, label_rank):
    """Yield sorted (user, label) pairs after each of the first two propagation iterations."""
    degrees = [Counter(nodes) for nodes in zip(*edges)]
    weights = [
        min(50 / degrees[0][u], 1) * min(50 / degrees[1][c], 1) for u, c in edges
    ]

    def propagate(side, messages):
        votes_by_node = defaultdict(Counter)
        labels_by_node = {}
        for edge, weight, msg in zip(edges, weights, messages):
            for label, votes in msg:
                votes_by_node[edge[side]][label] += math.ceil(votes * weight)
        for node, label_votes in votes_by_node.items():
            top = sorted(
                label_votes.items(), key=lambda item: (-item[1], label_rank[item[0]])
            )[:3]
            total = sum(votes for _, votes in top)
            labels_by_node[node] = [
                (label, math.ceil(votes / total * 10**6)) for label, votes in top
            ]
        return [labels_by_node[edge[side]] for edge in edges]

    initial = zip(edges, propagate(0, [[(chat, 10**6)] for _, chat in edges]))
    edge_msgs = [
        [(label, 1 if label == c else n) for label, n in msg] for (_, c), msg in initial
    ]
    for _ in range(2):
        edge_msgs = propagate(0, propagate(1, edge_msgs))
        yield sorted({(user, msg[0][0]) for (user, _), msg in zip(edges, edge_msgs)})


@pytest.mark.parametrize("task_ties", [150, communities.EDGES_PER_TASK])
def test_labels_match_reference_regardless_of_hub_partitioning(spark, task_ties):
    rng = random.Random(0)
    edges = [
        (user, user // 20 * 10 + rng.randrange(10))
        for user in range(160)
        for _ in range(3)
    ]
    edges += [(user, -1) for user in range(160)] + [
        (2**62, chat) for chat in range(-1, 80)
    ]
    memberships_df = create_df(spark, "user_id bigint, chat_id bigint", edges)
    label_rank = dict(
        collect_sorted_tuples(memberships_df.selectExpr("chat_id", "xxhash64(chat_id)"))
    )
    _, expected = reference_label_propagation(edges, label_rank)
    labels_df = communities.propagate_labels(
        memberships_df, min_gain=1, task_ties=task_ties
    )
    assert collect_sorted_tuples(labels_df) == expected
