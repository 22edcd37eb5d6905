"""Compare the maintenance jobs with a sequential reference. All test data is synthetic."""

from __future__ import annotations

import json

import pytest
from chatbazaar.errors import ValidationError
from chatbazaar.maintenance import jobs
from chatbazaar.maintenance.ledger import QUARANTINE, RequestLedger
from chatbazaar.schemas import OPERATIONAL_TABLES
from chatbazaar.stores import FolderStore
from tests.one_by_one import SequentialReference
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_dicts,
    request,
    collect_sorted_tuples,
    write_tables,
)


def assert_matches_sequential_reference(spark, data_dir, store, kinds):
    """Assert that the stored outcomes, quarantine and all eight tables match the reference."""
    ledger = RequestLedger(spark, data_dir, store)
    journal = {
        (row["kind"], row["request_id"]): row
        for row in collect_dicts(ledger.outcomes())
    }
    assert len(journal) == ledger.outcomes().count()
    reference = SequentialReference(
        data_dir, kinds, {key: row["new_id"] for key, row in journal.items()}
    )
    outcomes = {key: row["outcome"] for key, row in journal.items()}
    rejected = [
        (*key, outcome)
        for key, outcome in outcomes.items()
        if outcome not in ("added", "updated", "deleted")
    ]
    assert collect_sorted_tuples(
        ledger.store.read(QUARANTINE), "kind", "request_id", "reason"
    ) == sorted(rejected)
    assert outcomes == reference.outcomes
    for name, table in OPERATIONAL_TABLES.items():
        stored_df = ledger.tables.read(table)
        assert_same_rows(
            stored_df,
            [{c: row[c] for c in table.columns} for row in reference.tables[name]],
        )
        assert len(set(collect_sorted_tuples(stored_df, *table.key))) == len(
            set(collect_sorted_tuples(stored_df))
        )


def test_late_update_preserves_newer_update_and_other_jobs_output(
    spark, tmp_path, store
):
    def make_status_update(request_id, status, received_at):
        return request(
            request_id,
            "update_listing",
            {"status": status},
            item_id=1,
            received_at=received_at,
        )

    def write_input(name, *requests):
        return write_tables(
            tmp_path / name, marketplace_items=[{"id": 1}], api_requests=requests
        )

    request_log = [
        make_status_update(1, "sold", "2025-01-02"),
        request(2, "create_category", {"name": "Lamps"}),
    ]
    late_update = make_status_update(3, "pending", "2025-01-01")
    jobs.patch_listings(spark, write_input("first", *request_log), store)
    jobs.append_categories(spark, write_input("first", *request_log), store)
    with pytest.raises(ValidationError, match="no longer holds"):
        jobs.patch_listings(spark, write_input("rotated", late_update), store)
    patched_df = jobs.patch_listings(
        spark, write_input("grown", *request_log, late_update), store
    )
    assert collect_sorted_tuples(patched_df, "status", "updates_applied") == [
        ("sold", 2)
    ]
    categories_df = FolderStore(spark, store).read("marketplace_categories")
    assert collect_sorted_tuples(categories_df, "id", "name") == [(2, "Lamps")]


def test_row_affected_by_two_runs_is_reported_once(spark, tmp_path, store):
    request_log = [
        request(1, "delete_user", user_id=1),
        request(2, "delete_chat", chat_id=5),
    ]
    tables = {"users": [{"id": 1}], "chats": [{"id": 5, "created_by": 1}]}
    for log_size in (1, 2):
        data_dir = write_tables(
            tmp_path / str(log_size), **tables, api_requests=request_log[:log_size]
        )
        effects_df = jobs.cascade_deletes(spark, data_dir, store)
    assert collect_sorted_tuples(effects_df) == [
        ("chats", "5", "deleted"),
        ("users", "1", "deleted"),
    ]


def test_repair_is_idempotent_and_archives_full_removed_rows(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path,
        users=[{"id": 1}, {"id": 2, "email": "other@mail.example"}],
        chats=[{"id": 1, "created_by": 2}],
        messages=[{"id": 1}, {"id": 1}, {"id": 2, "sender_id": 2}],
        marketplace_items=[{"id": 1, "message_id": 2, "category_id": 9}],
    )
    assert collect_sorted_tuples(
        jobs.repair_operational_tables(spark, data_dir, store)
    ) == [
        ("chats", "1", "cleared"),
        ("marketplace_items", "1", "orphan"),
        ("messages", "2", "orphan"),
        ("users", "2", "duplicate"),
    ]
    repaired_store = FolderStore(spark, store)
    assert collect_sorted_tuples(repaired_store.read("messages"), "id") == [(1,)]
    records = dict(
        collect_sorted_tuples(repaired_store.read("repairs"), "table_name", "record")
    )
    assert json.loads(records["marketplace_items"])["category_id"] == 9
    assert jobs.repair_operational_tables(spark, store).isEmpty()


@pytest.mark.parametrize(
    "job", [jobs.append_users, jobs.patch_categories, jobs.replay_request_log]
)
class TestJobsWithoutSqlDefinition:

    def test_empty_input_returns_no_rows(self, spark, tmp_path, job):
        assert job(spark, write_tables(tmp_path)).isEmpty()


def test_replay_resolves_interdependent_category_deletes_and_listing_inserts(
    spark, tmp_path
):
    def make_listing_request(request_id, message_id, category_id):
        body = {"title": "lamp", "price": 5}
        foreign_keys = {
            "message_id": message_id,
            "chat_id": 1,
            "category_id": category_id,
        }
        return request(request_id, "create_listing", body, **foreign_keys)

    scenario = [
        (make_listing_request(1, message_id=1, category_id=1), "added"),
        (request(2, "delete_category", category_id=1), "in_use"),
        (make_listing_request(3, message_id=2, category_id=1), "added"),
        (make_listing_request(4, message_id=2, category_id=2), "already_listed"),
        (request(5, "delete_category", category_id=2), "deleted"),
        (make_listing_request(6, message_id=3, category_id=2), "unknown_category"),
        (make_listing_request(7, message_id=3, category_id=3), "added"),
        (request(8, "delete_category", category_id=3), "in_use"),
        (request(9, "create_category", {"name": "kind 3"}), "exists"),
        (request(10, "delete_message", message_id=3), "deleted"),
        (request(11, "delete_category", category_id=3), "deleted"),
        (request(12, "create_category", {"name": "kind 3"}), "added"),
    ]
    data_dir = write_tables(
        tmp_path,
        chats=[{"id": 1}],
        messages=[{"id": n} for n in (1, 2, 3)],
        marketplace_categories=[{"id": n, "name": f"kind {n}"} for n in (1, 2, 3)],
        api_requests=[api_request for api_request, _ in scenario],
    )
    outcomes = collect_sorted_tuples(
        jobs.replay_request_log(spark, data_dir), "request_id", "outcome"
    )
    assert outcomes == [
        (api_request["request_id"], outcome) for api_request, outcome in scenario
    ]


def test_rejected_signups_do_not_block_later_ones_and_reruns_are_incremental(
    spark, tmp_path
):
    signup_fields = [
        ("ana", "a"),
        ("ana", "b"),
        ("bob", "b"),
        ("bob", "c"),
        ("carl", "c"),
    ]
    signups = [
        {"signup_id": n, "username": username, "email": f"{local_part}@mail.example"}
        for n, (username, local_part) in enumerate(signup_fields)
    ]
    store = str(tmp_path / "store")
    for log_size in (3, 5):
        data_dir = write_tables(
            tmp_path / str(log_size), users=[{"id": 7}], signups=signups[:log_size]
        )
        outcomes = collect_sorted_tuples(jobs.append_users(spark, data_dir, store))
    assert [row[1] for row in outcomes] == ["added", "taken", "added", "taken", "added"]
    output_store = FolderStore(spark, store)
    usernames = [
        username
        for _, username in collect_sorted_tuples(
            output_store.read("users"), "id", "username"
        )
    ]
    assert usernames == ["someone", "ana", "bob", "carl"]
    (_, request_json), _ = collect_sorted_tuples(
        output_store.read(QUARANTINE), "request_id", "request"
    )
    assert json.loads(request_json)["email"] == "b@mail.example"


def test_import_stores_loaded_rows_and_quarantines_rejected_rows(
    spark, messy_dir, tmp_path
):
    outcomes_df = jobs.bulk_user_import(spark, messy_dir, str(tmp_path))
    output_store = FolderStore(spark, str(tmp_path))
    loaded = collect_sorted_tuples(
        outcomes_df.filter("loaded"), "signup_id", "username", "email"
    )
    assert (
        collect_sorted_tuples(output_store.read("users"), "id", "username", "email")
        == loaded
    )
    rejected = collect_sorted_tuples(outcomes_df.filter("NOT loaded"), "signup_id")
    assert (
        collect_sorted_tuples(output_store.read("refused_signups"), "signup_id")
        == rejected
    )


def test_signups_after_import_get_unique_ids_and_block_reimport(spark, tmp_path, store):
    for job, username in ((jobs.bulk_user_import, "ana"), (jobs.append_users, "bob")):
        signup = {
            "signup_id": 1,
            "username": username,
            "email": f"{username}@mail.example",
        }
        job(spark, write_tables(tmp_path / username, signups=[signup]), store)
    users_df = FolderStore(spark, store).read("users")
    assert collect_sorted_tuples(users_df, "id", "username") == [(1, "ana"), (2, "bob")]
    with pytest.raises(ValidationError, match="requests have been applied"):
        jobs.bulk_user_import(spark, str(tmp_path / "ana"), store)


def test_import_does_not_overwrite_maintained_users(spark, tiny_dir, tmp_path):
    jobs.append_users(spark, tiny_dir, str(tmp_path))
    with pytest.raises(ValidationError):
        jobs.bulk_user_import(spark, tiny_dir, str(tmp_path))
