"""Brute-force reference for the maintenance jobs: applies requests sequentially in memory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from chatbazaar.schemas import OPERATIONAL_TABLES, REQUEST_BODY
from tests.support import read_rows

LISTING_FIELDS = (
    "title",
    "description",
    "price",
    "current_price",
    "is_negotiable",
    "status",
    "image_urls",
)
PROFILE_FIELDS = ("display_name", "bio", "location", "contact_info")


class SequentialReference:
    """Replays requests of the given kinds. New rows reuse the IDs from the job under test."""

    def __init__(
        self, data_dir: str, kinds: Sequence[str], new_ids: Mapping[tuple, int]
    ):
        self.tables = {name: read_rows(data_dir, name) for name in OPERATIONAL_TABLES}
        self.outcomes = {}
        self.single_kind = len(kinds) == 1
        signups = [
            {**row, "kind": "signup", "request_id": row["signup_id"], "body": None}
            for row in read_rows(data_dir, "signups")
        ]
        log = signups + read_rows(data_dir, "api_requests")
        log.sort(
            key=lambda r: (r["received_at"], r["kind"] != "signup", r["request_id"])
        )
        for request in log:
            if request["kind"] in kinds:
                key = (request["kind"], request["request_id"])
                body = dict(request["body"] or dict.fromkeys(REQUEST_BODY))
                images = json.dumps(
                    body["image_urls"], ensure_ascii=False, separators=(",", ":")
                )
                body["image_urls"] = images if body["image_urls"] else None
                self.now = request["received_at"]
                self.new_id = new_ids.get(key)
                self.outcomes[key] = getattr(self, request["kind"])(request, body)

    def find(self, table, value, column="id"):
        return [
            row
            for row in self.tables[table]
            if value is not None and row[column] == value
        ]

    def all_new(self, rows):
        """Return whether every row was inserted during a single-kind replay.

        Single-kind jobs distinguish conflicts within the batch from conflicts with existing rows.
        """
        return all(self.single_kind and row.get("is_new") for row in rows)

    def insert(self, table, **values):
        defaults = {
            "id": self.new_id,
            **dict.fromkeys(["created_at", "joined_at", "linked_at"], self.now),
        }
        row = {
            name: {**defaults, **values}.get(name)
            for name in OPERATIONAL_TABLES[table].columns
        }
        self.tables[table].append({**row, "is_new": True})
        return "added"

    def remove(self, table, value, column="id"):
        deleted_rows = self.find(table, value, column)
        if deleted_rows:
            self.tables[table] = [
                row for row in self.tables[table] if row[column] != value
            ]
        cascades = {
            "users": [
                ("messages", "sender_id"),
                ("marketplace_items", "seller_id"),
                ("chat_members", "user_id"),
                ("seller_profiles", "user_id"),
            ],
            "chats": [
                (name, "chat_id")
                for name in ("messages", "marketplace_items", "chat_members")
            ],
            "messages": [("marketplace_items", "message_id")],
            "seller_profiles": [("seller_categories", "seller_profile_id")],
            "marketplace_categories": [("seller_categories", "category_id")],
        }
        for row in deleted_rows:
            for child_table, foreign_key in cascades.get(table, []):
                self.remove(child_table, row["id"], foreign_key)
            for chat in (
                self.find("chats", value, "created_by") if table == "users" else []
            ):
                chat["created_by"] = None
        return "deleted" if deleted_rows else "not_found"

    def link(self, profile_id, category_ids):
        for category_id in set(category_ids):
            if self.find("marketplace_categories", category_id):
                self.insert(
                    "seller_categories",
                    seller_profile_id=profile_id,
                    category_id=category_id,
                )

    def signup(self, request, body):
        email = request["email"] or ""
        local, _, domain = email.partition("@")
        email_ok = (
            local
            and "@" not in domain
            and "." in domain[1:-1]
            and email.split() == [email]
        )
        lengths_ok = _is_valid_length(request["username"], 3, 50) and _is_valid_length(
            request["full_name"], 1, 100
        )
        if not (email_ok and lengths_ok and len(email) <= 100):
            return "invalid"
        conflicts = self.find("users", request["username"], "username")
        conflicts += self.find("users", email, "email")
        if conflicts:
            return "taken" if self.all_new(conflicts) else "exists"
        return self.insert("users", **request, is_active=True)

    def create_chat(self, request, body):
        members = request["member_ids"] or []
        if body["chat_type"] not in ("private", "group"):
            return "bad_type"
        if len(members) < 2:
            return "too_few_members"
        if len(set(members)) < len(members) or not all(
            self.find("users", m) for m in members
        ):
            return "bad_members"
        for member in members:
            self.insert("chat_members", user_id=member, chat_id=self.new_id)
        return self.insert("chats", **body, created_by=members[0])

    def create_message(self, request, body):
        chat_id = request["chat_id"]
        sender_id = request["user_id"]
        if chat_id is None or sender_id is None or not body["content"]:
            return "invalid"
        if not self.find("chats", chat_id):
            return "unknown_chat"
        if not self.find("users", sender_id):
            return "unknown_user"
        body = {"message_type": "text", **_without_nulls(body), "is_deleted": False}
        return self.insert(
            "messages", **body, chat_id=chat_id, sender_id=sender_id, sent_at=self.now
        )

    def create_listing(self, request, body):
        message_id, chat_id, category_id = (
            request[n] for n in ("message_id", "chat_id", "category_id")
        )
        fields_ok = _is_valid_length(body["title"], 1, 200) and (body["price"] or 0) > 0
        if (
            None in (message_id, chat_id)
            or not fields_ok
            or len(body["currency"] or "") > 3
        ):
            return "invalid"
        messages = self.find("messages", message_id)
        chats = self.find("chats", chat_id)
        if not messages:
            return "unknown_message"
        if messages[0]["chat_id"] != chat_id:
            return "wrong_chat"
        if not chats:
            return "unknown_chat"
        if chats[0]["chat_type"] != "group":
            return "not_group"
        if not self.all_new(self.find("marketplace_items", message_id, "message_id")):
            return "already_listed"
        if category_id is not None and not self.find(
            "marketplace_categories", category_id
        ):
            return "unknown_category"
        if self.find("marketplace_items", message_id, "message_id"):
            return "repeat"
        body = {
            "currency": "USD",
            "is_negotiable": True,
            **_without_nulls(body),
            "status": "active",
        }
        seller_id = messages[0]["sender_id"]
        return self.insert("marketplace_items", **request, **body, seller_id=seller_id)

    def update_listing(self, request, body):
        updates = _get_sent_fields(request, body, LISTING_FIELDS)
        listings = self.find("marketplace_items", request["item_id"])
        if not listings:
            return "not_found"
        if not _is_valid_length(updates.get("title", "unsent"), 1, 200):
            return "invalid_title"
        if (updates.get("price", 1) or 0) <= 0:
            return "invalid_price"
        if _without_nulls(updates).get("current_price", 1) <= 0:
            return "invalid_current_price"
        if updates.get("status") not in (
            None,
            "active",
            "sold",
            "cancelled",
            "pending",
        ):
            return "invalid_status"
        listings[0].update(updates)
        return "updated"

    def create_category(self, request, body):
        if not _is_valid_length(body["name"], 1, 100):
            return "invalid"
        if conflicts := self.find("marketplace_categories", body["name"], "name"):
            return "repeat" if self.all_new(conflicts) else "exists"
        return self.insert("marketplace_categories", **body)

    def update_category(self, request, body):
        updates = _get_sent_fields(request, body, ("name", "description"))
        categories = self.find("marketplace_categories", request["category_id"])
        if not categories:
            return "not_found"
        if not _is_valid_length(updates.get("name", "unsent"), 1, 100):
            return "invalid"
        name_matches = self.find("marketplace_categories", updates.get("name"), "name")
        if any(row is not categories[0] for row in name_matches):
            return "exists"
        categories[0].update(updates)
        return "updated"

    def delete_category(self, request, body):
        category_id = request["category_id"]
        listings = self.find("marketplace_items", category_id, "category_id")
        if listings and self.find("marketplace_categories", category_id):
            return "in_use"
        return self.remove("marketplace_categories", category_id)

    def create_profile(self, request, body):
        if not self.find("users", request["user_id"]):
            return "unknown_user"
        if existing_profiles := self.find(
            "seller_profiles", request["user_id"], "user_id"
        ):
            return "repeat" if self.all_new(existing_profiles) else "has_profile"
        self.link(self.new_id, request["category_ids"] or [])
        return self.insert("seller_profiles", **body, user_id=request["user_id"])

    def update_profile(self, request, body):
        profiles = self.find("seller_profiles", request["profile_id"])
        if not profiles:
            return "not_found"
        if updates := _get_sent_fields(request, body, PROFILE_FIELDS):
            profiles[0].update(updates, updated_at=self.now)
        if request["category_ids"] is not None:
            self.remove("seller_categories", request["profile_id"], "seller_profile_id")
            self.link(request["profile_id"], request["category_ids"])
        return "updated"

    def delete_user(self, request, body):
        return self.remove("users", request["user_id"])

    def delete_chat(self, request, body):
        return self.remove("chats", request["chat_id"])

    def delete_message(self, request, body):
        return self.remove("messages", request["message_id"])


def _is_valid_length(text, min_length, max_length):
    return text is not None and min_length <= len(text) <= max_length


def _get_sent_fields(request, body, fields):
    return {name: body[name] for name in fields if name in request["sent_fields"]}


def _without_nulls(values):
    return {name: value for name, value in values.items() if value is not None}
