"""Batch resolution of the primary key lookups in a request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar import schemas
from chatbazaar.operators.frames import union_with_tag
from chatbazaar.operators.joins import lookup_join
from chatbazaar.scratch import materialize
from chatbazaar.sources.tables import Tables, messages_by_id

# Request kind -> (request column holding the lookup id, target table, label column).
LOOKUP_KINDS = {
    "get_user": ("user_id", schemas.USERS, "username"),
    "get_chat": ("chat_id", schemas.CHATS, "name"),
    "get_message": ("message_id", schemas.MESSAGES, "content"),
    "get_listing": ("item_id", schemas.LISTINGS, "title"),
    "get_category": ("category_id", schemas.CATEGORIES, "name"),
    "get_profile": ("profile_id", schemas.SELLER_PROFILES, "display_name"),
}


def resolve_key_lookups(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return a `found` flag and the matching row's `label` for each lookup request."""
    kind = F.col("kind")
    join_keys = ["kind", "wanted_id"]
    requested_id = F.coalesce(
        *(
            F.when(kind == name, F.col(id_col))
            for name, (id_col, _, _) in LOOKUP_KINDS.items()
        )
    )
    lookup_requests = requests.filter(kind.isin(*LOOKUP_KINDS)).select(
        "request_id", "kind", requested_id.alias("wanted_id")
    )
    # Materialize for accurate size statistics, so Spark can broadcast a small key set instead of
    # shuffling the tables.
    requested_keys = materialize(lookup_requests.select(*join_keys).distinct())

    def read_labels(table: schemas.Table, label_col: str) -> DataFrame:
        df = tables.read(table).select("id", label_col)
        if table is schemas.MESSAGES:
            message_ids = requested_keys.filter(kind == "get_message").select(
                F.col("wanted_id").alias("message_id")
            )
            df = messages_by_id(df, message_ids)
        return df.toDF("wanted_id", "label").withColumn("found", F.lit(True))

    labels_by_kind = {
        name: read_labels(table, label_col)
        for name, (_, table, label_col) in LOOKUP_KINDS.items()
    }
    matches = union_with_tag("kind", labels_by_kind).join(
        requested_keys, join_keys, "left_semi"
    )
    return lookup_join(
        lookup_requests, matches, join_keys, spread_by="request_id"
    ).select(
        "request_id",
        "kind",
        "wanted_id",
        F.col("found").isNotNull().alias("found"),
        "label",
    )
