"""Generate a small random dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed JSON. IDs are drawn from narrow ranges
so that key collisions, ties, orphaned foreign keys and chains of dependent requests are common.
Foreign keys are skewed: a third of them reference the same ID.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import parse_utc

TEXTS = [
    "",
    " ",
    "Retro lamp",
    "ÚNICO 20% off",
    "mk_2\nmint",
    'say "hi" \\ 🙂',
    "é" * 201,
    "x" * 600,
]
TERMS = [
    "",
    "retro",
    "único",
    "20\\%",
    "m_nt",
    "2%t",
    "\\",
    "\\l\\a",
    "_",
    "%",
    "🙂",
    "\\ _",
    "2_m",
]
NAMES = [
    "Books",
    "books",
    "Books ",
    "Bikes",
    "Cerámica",
    "Toys",
    "Tools",
    "",
    "n" * 101,
]
USERNAMES = ["ana", "ana_1", "ana 1", "Ana", "bo", "", "u" * 50, "u" * 60, "🙂🙂🙂"]
EMAILS = [
    "a@b",
    "a@@b.c",
    "a b@c.d",
    "@b.c",
    "a@.c",
    "a@b.",
    "l" * 120 + "@m.example",
    "a@b.c\n",
]
IMAGES = [
    "[]",
    '["a", "b", "a"]',
    ' ["é"]\n',
    "",
    '["a"',
    '{"u": 1}',
    "a,b",
    "[1]",
    '["a", null]',
]
STATUSES = [
    "active",
    "active",
    "active",
    "sold",
    "sold",
    "cancelled",
    "pending",
    "SOLD",
    "",
]
PRICES = [
    "0",
    "0.01",
    "0.15",
    "0.16",
    "19.99",
    "20",
    "40.96",
    "600",
    "600.01",
    "99999999.99",
    "-3",
]
TIMES = [
    "2024-03-01T23:30:00-06:00",
    "2024-03-02T00:15:00.25+05:30",
    "2024-03-02T10:00:00",
    "2024-03-03T10:00:00.123456Z",
    "2024-02-30T10:00:00Z",
    "2024",
    "unknown",
    "",
]
MALFORMED_LINES = [
    "",
    "[]",
    "null",
    "worker restarted",
    '{"resource": "users", "data": {"id": 1',
    '{"resource": "users", "data": {"id": 1}} tail',
    '{"resource": "users", "data": {"id": 1}}{"resource": "users", "data": {"id": 2}}',
    "{'resource': 'users', 'data': {'id': 1}}",
    '{"data": {"id": 1}}',
    '{"resource": "Users", "data": {"id": 1}}',
    '{"resource": "users"}',
    '{"resource": "users", "data": null}',
    '{"resource": "users", "data": [{"id": 1}]}',
    '{"resource": "users", "data": "{\\"id\\": 1}"}',
    '{"resource": "users", "data": {}}',
]
REQUEST_BODIES = {
    "create_chat": ["name", "chat_type", "description"],
    "create_message": ["content", "message_type"],
    "create_listing": [
        "title",
        "description",
        "price",
        "currency",
        "image_urls",
        "is_negotiable",
    ],
    "update_listing": [
        "title",
        "description",
        "price",
        "current_price",
        "is_negotiable",
        "status",
        "image_urls",
    ],
    "create_category": ["name", "description"],
    "update_category": ["name", "description"],
    "create_profile": ["display_name", "bio", "location", "contact_info"],
    "update_profile": ["display_name", "bio", "location", "contact_info"],
    "search_listings": ["status", "min_price", "max_price", "term"],
}
REQUEST_COUNTS = {
    **dict.fromkeys(REQUEST_BODIES, 70),
    **dict.fromkeys(["get_user", "get_chat", "get_message", "get_listing"], 8),
    **dict.fromkeys(["get_category", "get_profile", "delete_user"], 8),
    "create_listing": 200,
    "search_listings": 200,
    "delete_chat": 3,
    "delete_message": 40,
    "delete_category": 40,
}
USERS = 130
CHATS = 20
MESSAGES = 500
LISTINGS = 150
CATEGORIES = 20
PROFILES = 25


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        messages = [self.message(key) for key in self.ids(MESSAGES)]
        kinds = [kind for kind, count in REQUEST_COUNTS.items() for _ in range(count)]
        self.shuffle(kinds)
        memberships = sorted(
            {(self.pointer(USERS), self.pointer(CHATS)) for _ in range(160)}
        )
        seller_categories = sorted(
            {(self.pointer(PROFILES), self.pointer(CATEGORIES)) for _ in range(60)}
        )
        return {
            "users": [self.user(key) for key in self.ids(USERS)],
            "chats": [self.chat(key) for key in self.ids(CHATS)],
            "chat_members": [
                {"user_id": user_id, "chat_id": chat_id, "joined_at": self.time()}
                for user_id, chat_id in memberships
            ],
            "messages": messages + self.choices(messages, k=40) + [messages[3]] * 100,
            "marketplace_categories": [
                {
                    "id": key,
                    "name": self.choice([*NAMES[:4], f"kind {key}"]),
                    "created_at": self.time(),
                }
                for key in self.ids(CATEGORIES)
            ],
            "marketplace_items": [
                self.listing(key, messages) for key in self.ids(LISTINGS)
            ],
            "seller_profiles": [self.profile(key) for key in self.ids(PROFILES)],
            "seller_categories": [
                {"seller_profile_id": p, "category_id": c} for p, c in seller_categories
            ],
            "api_pages": self.pages(),
            "extract_lines": self.lines(),
            "signups": [self.signup(key) for key in range(250)],
            "api_requests": [
                self.request(key, kind, messages) for key, kind in enumerate(kinds)
            ],
        }

    def maybe(self, value, null_probability=0.12):
        return None if self.random() < null_probability else value

    def mostly(self, default, alternatives):
        return default if self.random() < 0.75 else self.choice(alternatives)

    def ids(self, count):
        return [key for key in range(-1, count) if key == 1 or self.random() < 0.9]

    def pointer(self, count):
        return 1 if self.random() < 1 / 3 else self.randrange(-1, count + 2)

    def time(self):
        start = self.choice(
            ["2023-09-30T22:00", "2024-06-30T23:00", "2024-09-30T22:30"]
        )
        offset = timedelta(
            days=self.choice([0, 0, 0, 1, 6, 7, 29, 30, 45]),
            minutes=self.choice([0, 0, 1, 30, 60, 90, 120, 600]),
            microseconds=self.choice([0, 0, 0, 1, 999_999]),
        )
        return self.maybe(parse_utc(start) + offset)

    def arrival(self):
        return parse_utc("2025-01-01") + timedelta(hours=self.randrange(72))

    def text(self):
        return self.maybe(self.choice(TEXTS))

    def user(self, key):
        return {
            "id": key,
            "username": self.mostly(f"user{key}", USERNAMES[2:]),
            "email": self.mostly(f"user{key}@mail.example", EMAILS),
            "full_name": self.choice(TEXTS),
            "is_active": self.maybe(self.random() < 0.85),
            "created_at": self.time(),
        }

    def chat(self, key):
        return {
            "id": key,
            "name": self.text(),
            "chat_type": (
                "group"
                if key == 1
                else self.choice(["group", "private"] * 3 + ["PRIVATE"])
            ),
            "created_at": self.time(),
            "created_by": self.maybe(self.pointer(USERS)),
        }

    def message(self, key):
        return {
            "id": key,
            "content": self.choice(TEXTS),
            "sender_id": self.pointer(USERS),
            "chat_id": self.pointer(CHATS),
            "sent_at": self.time(),
            "edited_at": self.maybe(self.time(), 0.8),
            "is_deleted": self.maybe(self.random() < 0.1),
            "message_type": self.maybe(
                self.mostly("text", ["image", "Text", "text ", ""])
            ),
        }

    def listing(self, key, messages):
        message = self.choice(messages)
        return {
            "id": key,
            "message_id": self.mostly(message["id"], [1, MESSAGES + 1]),
            "seller_id": self.mostly(message["sender_id"], [self.pointer(USERS)]),
            "chat_id": self.mostly(message["chat_id"], [self.pointer(CHATS)]),
            "category_id": self.maybe(
                self.mostly(self.pointer(4), [1, 2, 3, CATEGORIES + 1])
            ),
            "title": self.choice(TEXTS),
            "description": self.text(),
            "price": self.choice(PRICES),
            "currency": self.maybe(self.choice(["USD", "usd", "EUR", "EURO"])),
            "image_urls": self.maybe(self.choice(IMAGES)),
            "status": self.maybe(self.choice(STATUSES)),
            "is_negotiable": self.maybe(self.random() < 0.5),
            "current_price": self.maybe(self.choice(PRICES), 0.5),
            "created_at": self.time(),
            "sold_at": self.maybe(self.time(), 0.3),
        }

    def profile(self, key):
        return {
            "id": key,
            "user_id": self.pointer(USERS),
            "display_name": self.text(),
            "location": self.text(),
            "created_at": self.time(),
        }

    def signup(self, key):
        return {
            "signup_id": key,
            "received_at": self.arrival(),
            "username": self.maybe(
                self.mostly(f"user{self.pointer(2 * USERS)}", USERNAMES), 0.03
            ),
            "email": self.maybe(
                self.mostly(
                    f"user{self.randrange(USERS - 9, USERS + 50)}@mail.example", EMAILS
                ),
                0.03,
            ),
            "full_name": self.mostly("Some One", [None, *TEXTS]),
            "phone_number": self.maybe(
                self.choice(["\t+1 (555) 01", "+", "x", "5+5", "٣4", "9" * 30])
            ),
        }

    def request(self, key, kind, messages):
        values = {
            "name": self.choice(NAMES),
            "chat_type": self.choice(["group", "private", "Group"]),
            "message_type": self.choice(["image", ""]),
            "title": self.mostly("lamp", TEXTS),
            "currency": self.mostly("EUR", ["", "EURO"]),
            "image_urls": self.choice([[], ["a", "é\n"], ["a", None]]),
            "is_negotiable": self.random() < 0.5,
            "status": self.choice(STATUSES),
            "term": self.choice(TERMS),
            **{
                name: self.choice(PRICES)
                for name in ("price", "current_price", "min_price", "max_price")
            },
        }
        null_probability = 0.6 if kind == "search_listings" else 0.08
        fields = REQUEST_BODIES.get(kind, [])
        body = {
            name: self.maybe(values.get(name, self.choice(TEXTS)), null_probability)
            for name in fields
        }
        message = self.choice(messages[:80])
        foreign_keys = {
            "user_id": self.pointer(USERS),
            "chat_id": self.mostly(message["chat_id"], [self.pointer(CHATS)]),
            "message_id": message["id"] if self.random() < 0.9 else MESSAGES + 1,
            "item_id": self.pointer(LISTINGS),
            "category_id": self.pointer(CATEGORIES),
            "profile_id": self.pointer(PROFILES),
            "member_ids": [
                self.maybe(self.pointer(USERS), 0.03) for _ in range(self.randrange(5))
            ],
            "category_ids": [
                self.maybe(self.pointer(CATEGORIES)) for _ in range(self.randrange(4))
            ],
        }
        return {
            "request_id": key,
            "received_at": self.arrival(),
            "kind": kind,
            **{
                name: self.maybe(value, null_probability)
                for name, value in foreign_keys.items()
            },
            "body": self.maybe(body, 0.02),
            "sent_fields": [
                self.maybe(name, 0.05) for name in fields if self.random() < 0.6
            ],
        }

    def record(self, resource):
        def sample_foreign_key(count):
            return self.mostly(
                self.pointer(count), [self.pointer(count), None, "7", [1]]
            )

        fields = {
            "users": {
                "username": self.maybe(self.choice(USERNAMES)),
                "email": self.maybe(self.choice(EMAILS)),
                "is_active": self.choice([True, False, None, "yes"]),
            },
            "chats": {
                "name": self.text(),
                "chat_type": self.choice(["group", "private", "", None]),
            },
            "marketplace_items": {
                "seller_id": sample_foreign_key(15),
                "chat_id": sample_foreign_key(15),
                "category_id": sample_foreign_key(15),
                "title": self.text(),
                "price": self.choice(
                    [2.675, "12.505", 0, 40.0, 1e9, "ask me", None, True, "1e2"]
                ),
                "status": self.maybe(self.choice(STATUSES)),
                "image_urls": self.choice([[], ["b", "a", "b"], None, "a"]),
                "sold_at": self.maybe(self.choice(TIMES)),
            },
            "categories": {"name": self.maybe(self.choice(NAMES))},
            "sellers": {
                "category_ids": self.maybe(
                    [sample_foreign_key(15) for _ in range(self.randrange(4))]
                )
            },
        }.get(resource) or {
            "content": self.text(),
            "sender_id": sample_foreign_key(15),
            "chat_id": sample_foreign_key(15),
            "sent_at": self.maybe(self.choice(TIMES)),
            "message_type": self.choice(["text", "image", "", None]),
        }
        key = self.randrange(120 if "messages" in resource else 20)
        record = {
            "id": (
                key
                if self.random() < 0.9
                else self.choice([None, "3", 3.0, 2**63, True])
            ),
            "created_at": self.choice(TIMES),
            "trace": {"id": 9},
            **fields,
        }
        return {name: value for name, value in record.items() if self.random() < 0.95}

    def resource(self):
        other_resources = [
            "users",
            "chats",
            "marketplace_items",
            "categories",
            "sellers",
            "chat_messages",
        ]
        return self.choice(["messages"] * 3 + other_resources)

    def lines(self):
        resources = [self.resource() for _ in range(500)]
        lines = [
            json.dumps(
                {"resource": name, "data": self.record(name)},
                ensure_ascii=self.random() < 0.5,
            )
            for name in resources
        ] + MALFORMED_LINES
        line_numbers = self.sample(range(2 * len(lines)), len(lines))
        return [
            {"line_no": line_no, "line": line}
            for line_no, line in zip(line_numbers, lines)
        ]

    def pages(self):
        responses = []
        for _ in range(70):
            resource = self.resource()
            items = [self.record(resource) for _ in range(self.randrange(9))]
            items += self.choice([[], [], [None], [7, '{"id": 1}', [{"id": 1}]]])
            totals = {
                "total": self.choice([40, 41, None, "50"]),
                "total_pages": self.randrange(6),
            }
            body = json.dumps(
                {"items": items, **self.choice([totals, {}])}, ensure_ascii=False
            )
            page_key = {
                "resource": resource,
                "crawl_id": self.randrange(3),
                "page": self.randrange(1, 7),
            }
            failure = self.choice(
                [
                    (503, body),
                    (200, body[:-1]),
                    (200, body + "}"),
                    (200, '{"items": {}, "total": 99}'),
                ]
            )
            attempts = self.choice(
                [[(200, body)], [(200, body), failure], [failure, (200, body)]]
            )
            if resource == "chat_messages" and self.random() < 0.4:
                attempts = [failure]
            responses += [
                {**page_key, "http_status": status, "body": payload}
                for status, payload in attempts
            ]
        rows = [
            {"fetch_id": fetch_id, **response}
            for fetch_id, response in enumerate(responses)
        ]
        return self.sample(rows, len(rows))
