"""PageRank on the user reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import or_zero
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import repeated_lookups
from chatbazaar.scratch import materialize

DAMPING = 0.85
ITERATIONS = 10


def compute_pagerank(
    senders: DataFrame,
    replies: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return each sender's `replies_received` and weighted PageRank `score`. Scores sum to 1.

    Each reply contributes a share of its sender's score. The scores of dangling nodes (senders who
    never reply) are redistributed uniformly. `senders` may contain duplicate `sender_id` values.
    """
    weight = F.count("*").alias("weight")
    edges = materialize(replies.groupBy("sender_id", "replied_to").agg(weight))
    node_dfs = [
        senders.selectExpr("sender_id AS user_id"),
        edges.selectExpr("sender_id AS user_id", "weight AS replies_sent"),
        edges.selectExpr("replied_to AS user_id", "weight AS replies_received"),
    ]
    degrees = [
        or_zero(F.sum(name)).alias(name)
        for name in ("replies_sent", "replies_received")
    ]
    nodes = materialize(union_by_name(node_dfs).groupBy("user_id").agg(*degrees))
    uniform_share = 1 / max(nodes.count(), 1)

    scores = nodes.withColumn("score", F.lit(uniform_share))
    with repeated_lookups(
        edges, "sender_id", spread_by="replied_to"
    ) as lookup_out_edges:
        for _ in range(iterations):
            score_per_reply = scores.filter("replies_sent > 0").selectExpr(
                "user_id AS sender_id", "score / replies_sent AS per_reply"
            )
            contributions = lookup_out_edges(score_per_reply).selectExpr(
                "replied_to AS user_id", "weight * per_reply AS flow"
            )
            dangling_mass = (
                scores.filter("replies_sent = 0").agg(or_zero(F.sum("score"))).scalar()
            )
            incoming_score = or_zero(F.sum("flow")) + dangling_mass * uniform_share
            score = (1 - damping) * uniform_share + damping * incoming_score
            scores = materialize(
                union_by_name([nodes, contributions])
                .groupBy("user_id")
                .agg(*degrees, score.alias("score"))
            )
    return scores.select("user_id", "replies_received", "score")
