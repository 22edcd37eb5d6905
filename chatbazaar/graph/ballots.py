"""Message passing for label propagation on the bipartite user-chat graph.

A message holds one edge and the labels its sender votes for. The task that holds a node's messages
aggregates the votes, updates the messages with the node's top labels and sends them back, so each
step takes one shuffle and no join. Messages from one task to another are serialized into a single
row, called a packet.

Only hubs, the few high-degree nodes that would cause skew, are split across partitions and
aggregated across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatbazaar.operators.ordering import top_n_per_group
from chatbazaar.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Total integer votes cast by each node. Integer sums keep the result deterministic.
VOTE_SCALE = 1_000_000

_EDGE_FIELDS = {
    "user": "i8",
    "chat": "i8",
    "strength": "f8",
    "user_task": "i4",
    "chat_task": "i4",
}
_PACKET_SCHEMA = "task int, packet binary"
_LABEL_COUNT_SCHEMA = "chat_id bigint, label bigint, members bigint, of_chat bigint"


class BipartiteSide:
    """The user or chat side of the graph, where each node keeps its `top_k` highest-voted labels.

    `node_col` is 'user' or 'chat'. Chats are indexed from 1, and their indices serve as labels.
    Ties are broken in favor of the lower label.
    """

    def __init__(
        self, node_col: str, hub_ids: Sequence[int], top_k: int, num_partitions: int
    ):
        self._node = node_col
        self._hubs = list(hub_ids)
        self._places = top_k
        self._tasks = num_partitions
        vote_fields = [("labels", "i8", (top_k,)), ("votes", "i4", (top_k,))]
        self._form = np.dtype([*_EDGE_FIELDS.items(), *vote_fields])

    def task(self) -> Column:
        """Return the partition ID of an edge on this side."""
        is_hub = F.col(self._node).isin(self._hubs)
        partition_hash = F.when(is_hub, F.hash("user", "chat")).otherwise(
            F.hash(self._node)
        )
        return F.pmod(partition_hash, self._tasks).alias(f"{self._node}_task")

    def first_ballots(self, edges: DataFrame) -> DataFrame:
        """Build the initial packets for this side, with every chat voting for its own label."""
        node_col, message_dtype = self._node, self._form

        def initialize_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                messages = np.zeros(len(batch), message_dtype)
                for name in _EDGE_FIELDS:
                    messages[name] = batch[name].to_numpy()
                messages["labels"][:, 0], messages["votes"][:, 0] = (
                    messages["chat"],
                    VOTE_SCALE,
                )
                yield from _serialize_messages(messages, node_col).to_batches()

        return edges.select(*_EDGE_FIELDS).mapInArrow(
            initialize_messages, _PACKET_SCHEMA
        )

    def answer(
        self, packets: DataFrame, mute_echo: bool = False, count: bool = False
    ) -> DataFrame:
        """Build packets for the other side, splitting each node's votes among its top labels.

        With `mute_echo`, a chat's own label is reduced to a single vote per message. With `count`,
        extra rows report how many `members` of each chat rank each `label` first, along with the
        chat's size as `of_chat`.
        """
        node_col = self._node
        message_dtype = self._form
        top_k = self._places
        partitioned_packets, hub_top_labels = self._gathered(packets)

        def propagate_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            messages = _deserialize_messages(batches, message_dtype)
            if mute_echo:
                is_own_label = messages["labels"] == messages["chat"][:, None]
                messages["votes"][is_own_label & (messages["votes"] > 0)] = 1
            nodes, node_indices = np.unique(messages[node_col], return_inverse=True)
            label_counts = (
                [_count_primary_labels(nodes, node_indices, messages)] if count else []
            )
            labels, votes = _select_top_labels(
                nodes,
                _sum_weighted_votes(node_indices, messages),
                top_k,
                hub_top_labels,
            )
            normalized_votes = np.ceil(
                votes / votes.sum(axis=1, keepdims=True) * VOTE_SCALE
            )
            messages["labels"], messages["votes"] = labels.take(
                node_indices, 0
            ), normalized_votes.take(node_indices, 0)
            outgoing_packets = _serialize_messages(
                messages, "chat" if node_col == "user" else "user"
            )
            yield from pa.concat_tables(
                [outgoing_packets, *label_counts], promote_options="default"
            ).to_batches()

        return partitioned_packets.mapInArrow(
            propagate_labels,
            f"{_PACKET_SCHEMA}, {_LABEL_COUNT_SCHEMA}" if count else _PACKET_SCHEMA,
        )

    def winners(self, packets: DataFrame) -> DataFrame:
        """Return one row per node with its highest-voted `label`."""
        node_col = self._node
        message_dtype = self._form
        top_k = self._places
        partitioned_packets, hub_top_labels = self._gathered(packets)

        def assign_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            messages = _deserialize_messages(batches, message_dtype)
            nodes, node_indices = np.unique(messages[node_col], return_inverse=True)
            labels, _ = _select_top_labels(
                nodes,
                _sum_weighted_votes(node_indices, messages),
                top_k,
                hub_top_labels,
            )
            yield pa.record_batch({node_col: nodes, "label": labels[:, 0]})

        node_labels = partitioned_packets.mapInArrow(
            assign_labels, f"`{node_col}` bigint, label bigint"
        )
        return node_labels.distinct() if self._hubs else node_labels

    def _gathered(self, packets: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Repartition packets by task and collect top hub labels as (node, label, votes, rank)."""
        node_col = self._node
        message_dtype = self._form
        hub_ids = self._hubs
        hub_top_labels = []

        def sum_hub_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                messages = _deserialize_messages([batch], message_dtype)
                messages = messages[np.isin(messages[node_col], hub_ids)]
                nodes, node_indices = np.unique(messages[node_col], return_inverse=True)
                node_indices, labels, votes = _sum_weighted_votes(
                    node_indices, messages
                )
                yield pa.record_batch(
                    {"hub": nodes[node_indices], "label": labels, "votes": votes}
                )

        packets = packets.filter("task IS NOT NULL").select("task", "packet")
        if hub_ids:
            packets = materialize(packets)
            partial_sums = packets.mapInArrow(
                sum_hub_votes, "hub bigint, label bigint, votes bigint"
            )
            totals = partial_sums.groupBy("hub", "label").agg(
                F.sum("votes").alias("votes")
            )
            order_by = [F.desc("votes"), "label"]
            hub_top_labels = top_n_per_group(
                totals, ["hub"], order_by, self._places
            ).collect()
        return packets.repartitionById(self._tasks, "task"), np.array(
            hub_top_labels, "i8"
        ).reshape(-1, 4)


def _serialize_messages(messages: np.ndarray, target_side: str) -> pa.Table:
    messages = messages.take(messages[f"{target_side}_task"].argsort())
    partition_ids = messages[f"{target_side}_task"]
    starts = _find_run_starts(partition_ids)
    packets = [chunk.tobytes() for chunk in np.split(messages, starts)[1:]]
    return pa.table(
        {"task": partition_ids[starts], "packet": pa.array(packets, pa.binary())}
    )


def _deserialize_messages(
    batches: Iterable[pa.RecordBatch], message_dtype: np.dtype
) -> np.ndarray:
    packets = (packet for batch in batches for packet in batch["packet"].to_pylist())
    return np.frombuffer(bytearray().join(packets), message_dtype)


def _sum_weighted_votes(
    node_indices: np.ndarray, messages: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the votes for each node and label, weighted by edge strength."""
    votes = np.ceil(messages["votes"] * messages["strength"][:, None]).astype("i8")
    has_votes = votes > 0
    return _sum_by_node_and_label(
        node_indices.repeat(has_votes.sum(axis=1)),
        messages["labels"][has_votes],
        votes[has_votes],
    )


def _select_top_labels(
    nodes: np.ndarray,
    vote_totals: tuple[np.ndarray, ...],
    top_k: int,
    hub_top_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's top labels and their votes, highest first. Unused slots have zero votes."""
    node_indices, labels, votes = vote_totals
    starts = _find_run_starts(node_indices)
    top_labels, top_votes = np.zeros((2, len(nodes), top_k), "i8")
    for rank in range(top_k):
        max_indices = np.flatnonzero(
            votes == np.maximum.reduceat(votes, starts)[node_indices]
        )
        best_indices = max_indices[_find_run_starts(node_indices[max_indices])]
        top_labels[:, rank], top_votes[:, rank] = (
            labels[best_indices],
            votes[best_indices],
        )
        votes[best_indices] = 0
    hub_ids, hub_labels, hub_votes, hub_ranks = hub_top_labels[
        np.isin(hub_top_labels[:, 0], nodes)
    ].T
    hub_indices = nodes.searchsorted(hub_ids), hub_ranks - 1
    top_labels[hub_indices], top_votes[hub_indices] = hub_labels, hub_votes
    return top_labels, top_votes


def _count_primary_labels(
    chats: np.ndarray, node_indices: np.ndarray, messages: np.ndarray
) -> pa.Table:
    chat_sizes = np.bincount(node_indices)
    node_indices, labels, member_counts = _sum_by_node_and_label(
        node_indices, messages["labels"][:, 0], np.ones_like(node_indices)
    )
    return pa.table(
        {
            "chat_id": chats[node_indices],
            "label": labels,
            "members": member_counts,
            "of_chat": chat_sizes[node_indices],
        }
    )


def _sum_by_node_and_label(
    node_indices: np.ndarray, labels: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by (node index, label) and return the sorted keys with the sum of their values."""
    stride = labels.max(initial=0) + 1
    group_keys = node_indices * stride + labels
    sort_order = group_keys.argsort()
    starts = _find_run_starts(group_keys[sort_order])
    return *np.divmod(group_keys[sort_order[starts]], stride), np.add.reduceat(
        values[sort_order], starts
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))
