"""Maintenance jobs: one per write request kind, plus a replay of the full request log.

Each job reads requests and tables from `data_dir`, which is never modified, and writes the updated
tables, request outcomes and rejected requests to the `store` directory. Jobs that share a store
build on each other's changes. If no store is given, the session's scratch space is used.

Requests are applied in order of timestamp, then id, and never more than once. Each request gets the
first matching outcome, in the order listed in the job's docstring. A late-arriving request is still
applied at its correct position, and subsequent requests are reprocessed. To run a report on the
result, pass the store as its data directory.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.functions.numbers import or_zero
from chatbazaar.maintenance import categories, listings, profiles, repair, users
from chatbazaar.maintenance.batches import CASCADING, DELETION_EFFECTS, catch_up, replay
from chatbazaar.maintenance.decisions import is_accepted
from chatbazaar.maintenance.ledger import OUTCOMES, SIGNUP, RequestLedger, max_id_marker
from chatbazaar.operators.frames import union_by_name
from chatbazaar.quality.tables import repeated_values
from chatbazaar.schemas import OPERATIONAL_TABLES, USERS
from chatbazaar.scratch import scratch_scope
from chatbazaar.sources.tables import open_tables
from chatbazaar.stores import Replace, Store, open_store


def append_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append valid signups to users, giving each username and email to the earliest signup.

    A signup is 'invalid' if its username, email or full name violates `chatbazaar.functions.rules`,
    'exists' if an existing user has its username or email, and 'taken' if an earlier accepted
    signup does. Rejected signups reserve neither value. Returns each outcome, with the new user's
    id if 'added'.
    """
    ledger = catch_up(RequestLedger(spark, data_dir, store), SIGNUP)
    return ledger.outcomes(SIGNUP).selectExpr(
        "request_id AS signup_id", "outcome", "new_id AS user_id"
    )


def append_chats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the requested chats whose members all exist, with their membership rows.

    Rejection reasons are 'bad_type', 'too_few_members' (fewer than two) and 'bad_members' (a null,
    duplicate or unknown member). The first member is the creator. Returns each outcome, with the
    creator, member count and new id if 'added'.
    """
    kind = "create_chat"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).selectExpr(
        "request_id", "outcome", "created_by", "members_added", "new_id AS chat_id"
    )


def append_messages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append the posted messages whose chat and sender exist.

    A request is 'invalid' if it lacks a chat, sender or content, and is then checked for
    'unknown_chat' and 'unknown_user'. Senders need not be members, and repeated posts are not
    deduplicated. Returns each outcome, with the type, timestamp and new id if 'added'.
    """
    kind = "create_message"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).selectExpr(
        "request_id", "outcome", "message_type", "sent_at", "new_id AS message_id"
    )


def create_listings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the requested listings from group messages, at most one per message.

    Rejection reasons are 'invalid' (ids, title, price or currency), 'unknown_message',
    'wrong_chat', 'unknown_chat', 'not_group', 'already_listed', 'unknown_category', and 'repeat' if
    an earlier request listed the message. A new listing is active and belongs to the message's
    sender. Returns each outcome, with the seller and listing details if 'added'.
    """
    kind = "create_listing"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).select(
        "request_id", "outcome", "seller_id", "currency", "is_negotiable", "image_count"
    )


def patch_listings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply partial updates to listings in chronological order and return all listings.

    An update sets only the fields it provides, including explicit nulls. The entire update is
    rejected if the listing is missing or a provided title, price or status is invalid.
    `updates_applied` is the number of accepted updates per listing.
    """
    kind = "update_listing"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    updated_df = ledger.tables.listings.select(
        "id", *listings.PATCHABLE_FIELDS, "sold_at"
    )
    return _with_update_counts(updated_df, ledger.outcomes(kind), "item_id")


def append_categories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append the requested categories whose names are not already in use.

    A request is 'invalid' unless the name has 1 to 100 characters, 'exists' if a category has that
    name, and 'repeat' if an earlier request created it. Returns each outcome, with the new id if
    'added'.
    """
    kind = "create_category"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).selectExpr(
        "request_id", "name", "outcome", "new_id AS category_id"
    )


def patch_categories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply partial updates to categories without name conflicts and return all categories.

    An update sets only the fields it provides. The entire update is rejected if the category is
    missing, or if the provided name is invalid or belongs to another category at that time.
    `updates_applied` is the number of accepted updates per category.
    """
    kind = "update_category"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    updated_df = ledger.tables.categories.select("id", *categories.PATCHABLE_FIELDS)
    return _with_update_counts(updated_df, ledger.outcomes(kind), "category_id")


def delete_categories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Delete the requested categories that no listing references, along with their seller links.

    A request is 'not_found' if the category is missing or already deleted, and 'in_use' if listings
    of any status reference it. Returns each outcome with the number of blocking listings or removed
    links.
    """
    kind = "delete_category"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).select(
        "request_id", "category_id", "outcome", "blocking_items", "links_removed"
    )


def deletable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that can be deleted because no listing references them."""
    tables = open_tables(spark, data_dir)
    return categories.unused_categories(tables.categories, tables.listings)


def append_seller_profiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create seller profiles, at most one per existing user, linked to the requested categories.

    Rejection reasons are 'unknown_user', 'has_profile' and 'repeat' (a duplicate of an earlier
    request). Unknown categories are dropped without rejecting the request. Returns each outcome,
    with the linked categories and the new id if 'added'.
    """
    kind = "create_profile"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    return ledger.outcomes(kind).selectExpr(
        "request_id", "user_id", "outcome", "linked_categories", "new_id AS profile_id"
    )


def patch_seller_profiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply partial updates to seller profiles and their category links, and return all profiles.

    An update sets only the fields it provides, and is rejected only if the profile is missing. A
    category list, even an empty one, replaces all existing links; unknown categories are dropped.
    `updates_applied` is the number of accepted updates per profile.
    """
    kind = "update_profile"
    ledger = catch_up(RequestLedger(spark, data_dir, store), kind)
    tables = ledger.tables
    links_df = tables.seller_categories.groupBy(
        F.col("seller_profile_id").alias("id")
    ).agg(F.sort_array(F.collect_list("category_id")).alias("linked"))
    updated_df = tables.seller_profiles.join(links_df, "id", "left").select(
        "id",
        *profiles.PATCHABLE_FIELDS,
        F.coalesce("linked", F.array()).alias("linked_categories"),
    )
    return _with_update_counts(updated_df, ledger.outcomes(kind), "profile_id")


def cascade_deletes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Delete users, chats and messages with their dependent rows, and return the affected rows.

    Deletes cascade along `schemas.FOREIGN_KEYS` to messages, listings, memberships, profiles and
    category links. Deleting a chat's creator keeps the chat and sets that foreign key to null. Each
    affected row is reported once, by table and key, as 'deleted' or 'creator_cleared'.
    """
    return catch_up(RequestLedger(spark, data_dir, store), CASCADING).store.read(
        DELETION_EFFECTS
    )


def replay_request_log(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    instalment_days: float = 7.0,
    before: datetime | None = None,
) -> DataFrame:
    """Apply all signups and write requests to the eight operational tables in chronological order.

    The log is committed in batches spanning `instalment_days`, and a restart resumes from the last
    commit. A new row's id is the maximum id for that entity in the source tables plus the request's
    position among all signups and write requests, so later requests in the log can reference it.
    Returns each request's outcome and the id of the row it created, if any.
    """
    ledger = RequestLedger(spark, data_dir, store)
    replay(ledger, timedelta(days=instalment_days), before)
    return ledger.outcomes().select(
        "kind", "request_id", "received_at", "outcome", "new_id"
    )


def bulk_user_import(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build a new users table from raw signups, cleaning them and making usernames unique.

    Fixes values that `append_users` would reject: text is truncated, phone numbers are normalised
    to digits, and duplicate usernames are suffixed with '_1', '_2' and so on. A row is `loaded`,
    using its signup id, if it is complete and no earlier row has its username or email. Other rows
    are written to `refused_signups`. Fails if requests have already been applied to the store,
    because their changes would be lost.
    """
    decisions_df = users.decide_import(open_tables(spark, data_dir).signups)
    imported_df = users.new_users(decisions_df.withColumn("new_id", F.col("signup_id")))
    rejected_df = decisions_df.filter(~is_accepted()).withColumnRenamed(
        "outcome", "reason"
    )
    target = open_store(spark, store)
    if "users" in target.tables() and "refused_signups" not in target.tables():
        raise ValidationError("the store already has users that were not imported")
    _require_no_applied_requests(target)
    if not union_by_name(
        repeated_values(imported_df, field) for field in users.UNIQUE_FIELDS
    ).isEmpty():
        raise ValidationError("the imported users repeat a username or an email")
    markers = {max_id_marker(USERS): imported_df.agg(F.max("id")).first()[0] or 0}
    target.publish(
        [Replace("users", imported_df), Replace("refused_signups", rejected_df)],
        markers,
    )
    return decisions_df.select(
        "signup_id",
        "username",
        "email",
        "full_name",
        "phone_number",
        is_accepted().alias("loaded"),
    )


def repair_operational_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Repair unique and foreign key violations in the eight tables and return the changes.

    A row is removed as a 'duplicate' if any row with a lower id has the same value in a unique
    column, and as an 'orphan' if a required parent row is missing or removed. An optional foreign
    key to such a parent is set to null ('cleared'). The tables are validated, then committed to the
    store together with `repairs`, which holds the full record of each removed row. Exact duplicate
    messages are deduplicated without being reported as changes.
    """
    target = open_store(spark, store)
    _require_no_applied_requests(target)
    with scratch_scope(spark):
        flagged_tables = repair.flag_constraint_violations(open_tables(spark, data_dir))
        repaired = repair.kept(flagged_tables)
        repair.require_consistent(repaired)
        writes = [
            Replace(t.name, repaired.read(t), t.key)
            for t in OPERATIONAL_TABLES.values()
        ]
        target.publish([*writes, Replace("repairs", repair.changes(flagged_tables))])
    return target.read("repairs").drop("record")


def _require_no_applied_requests(store: Store) -> None:
    if OUTCOMES.name in store.tables():
        raise ValidationError(
            "requests have been applied to this store; load into a new one"
        )


def _with_update_counts(df: DataFrame, outcomes_df: DataFrame, key: str) -> DataFrame:
    counts_df = (
        outcomes_df.filter(is_accepted()).groupBy(F.col(key).alias("id")).count()
    )
    joined_df = df.join(counts_df, "id", "left")
    return joined_df.select(*df.columns, or_zero("count").alias("updates_applied"))
