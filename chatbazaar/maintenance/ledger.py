"""Stored copies of the operational tables, with an audit log of every request applied to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar import schemas
from chatbazaar.errors import ValidationError
from chatbazaar.functions.jsontext import LOSSLESS_JSON_OPTIONS
from chatbazaar.maintenance.decisions import is_accepted, when_added
from chatbazaar.operators.frames import union_by_name
from chatbazaar.operators.joins import lookup_join
from chatbazaar.operators.ordering import with_row_numbers
from chatbazaar.schemas import (
    API_REQUESTS,
    FOREIGN_KEYS,
    OPERATIONAL_TABLES,
    SIGNUPS,
    Table,
)
from chatbazaar.scratch import materialize, scratch_path
from chatbazaar.session import run_concurrently
from chatbazaar.sources.database import is_jdbc_url
from chatbazaar.sources.tables import SOURCE_MARKER, open_tables, stored_tables
from chatbazaar.stores import (
    Append,
    FolderStore,
    Replace,
    Upsert,
    Write,
    not_removed,
    read_or_empty,
)

SIGNUP = "signup"
# Maps each request kind that inserts rows to its target table.
CREATED_TABLES = {
    SIGNUP: schemas.USERS,
    "create_chat": schemas.CHATS,
    "create_message": schemas.MESSAGES,
    "create_listing": schemas.LISTINGS,
    "create_category": schemas.CATEGORIES,
    "create_profile": schemas.SELLER_PROFILES,
}

# One row per processed request, with the job that processed it and the store version it read.
# The columns after `new_id` are populated only for the request kinds they apply to.
OUTCOMES = Table(
    "request_outcomes",
    key=("kind", "request_id"),
    columns={
        "kind": "string",
        "request_id": "bigint",
        "received_at": "timestamp",
        "job": "string",
        "basis": "bigint",
        "outcome": "string",
        "new_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "bigint",
        "profile_id": "bigint",
        "name": "string",
        "created_by": "bigint",
        "members_added": "bigint",
        "message_type": "string",
        "sent_at": "timestamp",
        "seller_id": "bigint",
        "currency": "string",
        "is_negotiable": "boolean",
        "image_count": "int",
        "linked_categories": "array<bigint>",
        "blocking_items": "bigint",
        "links_removed": "bigint",
    },
)
QUARANTINE = "refused_requests"

# Ids of rows rolled back for a late-arriving request. Only the original requests can reuse them.
_RESERVED_IDS = "reserved_ids"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The contents of one commit: request decisions and the resulting writes.
Publication = tuple[Sequence[DataFrame], Sequence[Append | Upsert]]


class RequestLedger:
    """Tracks the state of the operational tables as requests are applied.

    Tables are copy-on-write: each is read from the source until its first change stores a copy,
    after which only changed rows are written. Tables, outcomes and rejected requests are always
    committed together. Requests with an outcome are skipped, so reruns and restarts are idempotent.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: str | None = None):
        self.source = open_tables(spark, data_dir)
        self.store = FolderStore(spark, store or scratch_path(spark, "operational"))
        self.tables = stored_tables(self.store, self.source)
        # JDBC URLs may contain credentials, so they are not persisted.
        self._source_mark = (
            {} if is_jdbc_url(data_dir) else {SOURCE_MARKER: str(data_dir)}
        )
        self._reserved = self._stored_reservations()

    def has_run(self, job: str) -> bool:
        return self.store.mark(f"job:{job}") is not None

    def undecided(
        self, kinds: Sequence[str], before: datetime | None = None
    ) -> DataFrame:
        """Return requests of the given kinds with no outcome yet. Signups have kind 'signup'."""
        requests_df = self._logged(kinds).join(
            self.outcomes(*kinds), list(OUTCOMES.key), "left_anti"
        )
        return (
            requests_df
            if before is None
            else requests_df.filter(F.col("received_at") < F.lit(before))
        )

    def earliest_pending(
        self, kinds: Sequence[str], before: datetime | None
    ) -> datetime | None:
        (micros,) = (
            self.undecided(kinds, before)
            .agg(F.unix_micros(F.min("received_at")))
            .first()
        )
        return None if micros is None else _EPOCH + timedelta(microseconds=micros)

    def pending(
        self, kinds: Sequence[str], before: datetime | None = None
    ) -> DataFrame:
        """Return pending requests with a `step` number, ordered by time, signups first, then id."""
        requests_df = with_row_numbers(self.undecided(kinds, before), _time_order())
        return requests_df.withColumnRenamed("position", "step").drop("total")

    def outcomes(self, *kinds: str) -> DataFrame:
        outcomes_df = read_or_empty(self.store, OUTCOMES)
        return outcomes_df.filter(F.col("kind").isin(*kinds)) if kinds else outcomes_df

    def go_back_for_late_requests(
        self, kinds: Sequence[str], before: datetime | None
    ) -> list[tuple[str, datetime]]:
        """Roll back the store so late-arriving requests of these kinds can be applied in order.

        Reverts the first commit containing a request ordered after a pending one, and all later
        commits. Returns each reverted commit's job and exclusive end timestamp, in replay order.
        Replaying requires the original requests, so they must still be in the log.
        """
        if OUTCOMES.name not in self.store.tables():
            return []
        sort_key = F.struct(*_time_order())
        min_pending_key = self.undecided(kinds, before).agg(F.min(sort_key)).scalar()
        (base_version,) = (
            self.outcomes(*kinds)
            .filter(sort_key > min_pending_key)
            .agg(F.min("basis"))
            .first()
        )
        if base_version is None:
            return []
        reverted_df = self.outcomes().filter(F.col("basis") >= base_version)
        end_micros = (F.unix_micros(F.max("received_at")) + 1).alias("end")
        commits_df = reverted_df.groupBy("basis", "job").agg(
            end_micros, F.collect_set("kind").alias("kinds")
        )
        commits = sorted(commits_df.collect())
        log_df = self._logged([kind for row in commits for kind in row.kinds])
        missing_request = reverted_df.join(
            log_df, list(OUTCOMES.key), "left_anti"
        ).first()
        if missing_request:
            raise ValidationError(
                f"a late request needs {missing_request.kind} {missing_request.request_id} to be decided again, "
                "but the log no longer holds it"
            )
        ids_df = reverted_df.select(*OUTCOMES.key, "new_id").dropna()
        self._reserved = (
            ids_df if self._reserved is None else ids_df.union(self._reserved)
        )
        self.store.go_back_to(base_version)
        return [(row.job, _EPOCH + timedelta(microseconds=row.end)) for row in commits]

    def with_origins(self, kind: str) -> DataFrame:
        """Return the target table for `kind`, flagging rows it inserted earlier as `requested`."""
        table_df = self.tables.read(CREATED_TABLES[kind])
        if OUTCOMES.name not in self.store.tables():
            return table_df
        inserted_df = (
            self.outcomes(kind).selectExpr("new_id AS id", "true AS requested").dropna()
        )
        return table_df.join(inserted_df, "id", "left")

    def with_new_ids(
        self, decided: DataFrame, kind: str, *child_tables: Table
    ) -> DataFrame:
        """Assign inserted rows a `new_id`: the maximum source id plus the request's log position.

        The maximum includes foreign key values in `child_tables`, so orphaned rows never match a
        new id, but excludes ids referenced only by requests. As with a database sequence, other
        requests leave gaps, and an id is never reused, even after its row is deleted.
        """
        table = CREATED_TABLES[kind]
        foreign_keys = (
            fk for fk in FOREIGN_KEYS if fk.target is table and fk.table in child_tables
        )
        id_columns = [(table, "id"), *((fk.table, fk.column) for fk in foreign_keys)]
        used_ids_df = union_by_name(
            self.source.read(owner).selectExpr(f"{name} id")
            for owner, name in id_columns
        )
        max_imported_id = self.store.mark(max_id_marker(table))
        id_offset = max(
            used_ids_df.agg(F.max("id")).first()[0] or 0, max_imported_id or 0, 0
        )
        if OUTCOMES.name in self.store.tables():
            max_id_expr = F.max(F.when(F.col("kind") == kind, F.col("new_id")))
            processed_count, max_assigned_id = (
                self.outcomes().agg(F.count("*"), max_id_expr).first()
            )
            id_offset = max(id_offset + processed_count, max_assigned_id or 0)
        if self._reserved is None:
            return when_added(decided, new_id=F.col("step") + id_offset)
        reserved_df = self._reserved.filter(F.col("kind") == kind)
        id_offset = max(id_offset, reserved_df.agg(F.max("new_id")).first()[0] or 0)
        joined_df = decided.join(reserved_df, list(OUTCOMES.key), "left")
        return when_added(
            joined_df, new_id=F.coalesce("new_id", F.col("step") + id_offset)
        )

    def commit(
        self,
        job: str,
        decisions: Sequence[DataFrame],
        writes: Sequence[Append | Upsert],
    ) -> None:
        """Commit table changes together with the request decisions that produced them."""
        outcome_dfs = (
            df.select(*(name for name in OUTCOMES.columns if name in df.columns))
            for df in decisions
        )
        spark = self.store.spark
        base_version = self.store.basis
        outcomes_df = union_by_name([OUTCOMES.empty(spark), *outcome_dfs])
        outcomes_df = outcomes_df.withColumns(
            {"job": F.lit(job), "basis": F.lit(base_version)}
        )
        writes = [
            *run_concurrently(
                spark, [partial(self._on_stored_copy, write) for write in writes]
            ),
            Append(OUTCOMES.name, OUTCOMES.conform(outcomes_df)),
            Append(QUARANTINE, union_by_name(map(refusals, decisions))),
        ]
        if self._reserved is not None:
            unused_ids_df = self._reserved.join(
                outcomes_df, self._reserved.columns, "left_anti"
            )
            writes.append(Replace(_RESERVED_IDS, unused_ids_df))
        self.store.publish(writes, {**self._source_mark, f"job:{job}": base_version})
        self._reserved = self._stored_reservations()

    def _stored_reservations(self) -> DataFrame | None:
        return (
            self.store.read(_RESERVED_IDS)
            if _RESERVED_IDS in self.store.tables()
            else None
        )

    def _logged(self, kinds: Sequence[str]) -> DataFrame:
        log_dfs = []
        if SIGNUP in kinds:
            signups_df = self.source.signups.withColumnRenamed(
                "signup_id", "request_id"
            )
            log_dfs.append(signups_df.withColumn("kind", F.lit(SIGNUP)))
        if set(kinds) - {SIGNUP}:
            log_dfs.append(self.source.api_requests.filter(F.col("kind").isin(*kinds)))
        return union_by_name(log_dfs)

    def _on_stored_copy(self, write: Append | Upsert) -> Write:
        """Convert a table's first write into a full copy of the source with the change applied."""
        table = OPERATIONAL_TABLES.get(write.table)
        if table is None or write.table in self.store.tables():
            return write
        source_df = self.source.read(table)
        if isinstance(write, Append):
            return Replace(write.table, source_df.unionByName(write.rows))
        # Materialize the changes so their actual size determines whether the table is shuffled.
        changes_df = materialize(write.rows)
        unchanged_df = lookup_join(
            source_df,
            changes_df.select(*write.key),
            write.key,
            spread_by=(),
            how="left_anti",
        )
        return Replace(
            write.table,
            table.conform(unchanged_df.unionByName(not_removed(changes_df))),
        )


def max_id_marker(table: Table) -> str:
    """Return the marker key under which a bulk load records the maximum id written to a table."""
    return f"highest_id:{table.name}"


def build_upserts(changes: Mapping[str, DataFrame]) -> list[Upsert]:
    """Build upserts from a mapping of operational table name to changed rows."""
    return [
        Upsert(name, df, OPERATIONAL_TABLES[name].key) for name, df in changes.items()
    ]


def refusals(decided: DataFrame) -> DataFrame:
    """Return rejected requests with their reason and full payload, for correction and retry."""
    request_columns = [
        name
        for name in decided.columns
        if name in {*API_REQUESTS.columns, *SIGNUPS.columns}
    ]
    payload = F.to_json(
        F.struct(*request_columns),
        {**LOSSLESS_JSON_OPTIONS, "ignoreNullFields": "true"},
    )
    return decided.filter(~is_accepted()).select(
        "kind", "request_id", F.col("outcome").alias("reason"), payload.alias("request")
    )


def _time_order() -> list[Column]:
    return [
        F.col("received_at"),
        (F.col("kind") != SIGNUP).alias("later"),
        F.col("request_id"),
    ]
