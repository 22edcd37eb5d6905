"""Test secret spans against a regex reference. All credentials here are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
import string

from chatbazaar.llm.queries import document_secrets
from chatbazaar.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, collect_sorted_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
    offsets_by_kind = [
        ("assign", [m.span() for m in assignments if len(m[2]) >= 6]),
        (
            "access",
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        ),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (start, f"{kind}:{start}:{end}")
        for kind, offsets in offsets_by_kind
        for start, end in offsets
    ]
    return [serialized for _, serialized in sorted(spans, key=lambda span: span[0])]


def test_pattern_spans_match_reference_on_random_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "X7" * 5,
        "0a" * 7,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(200)),
    ]
    rows = collect_dicts(
        document_secrets(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_secret_spans(texts[row["doc_id"]] or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [f'😀 Token = "{"ab12" * 6}"', "password = short", "my_secret:sixsix"]
    report_df = document_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_tuples(report_df, "doc_id", "n_assign", "spans") == [
        (0, 1, "assign:2:35,hex:11:35"),
        (1, 0, ""),
        (2, 1, "assign:3:16"),
    ]


def test_detects_random_strings_and_ignores_identifiers_and_digests(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "getElementsByTagNameAndNamespace",
        "MAX_RETRIES_BEFORE_GIVING_UP",
        "/usr/share/doc/python3/examples",
        "123e4567-E89B-12d3-a456-426614174000",
        hashlib.sha1(b"a file").hexdigest().upper(),
        f"sha384-{keys[0]}==",
        "31415926535897932384626",
    ]
    long_key = "".join(rng.choices(string.ascii_letters, k=300_000))
    texts = [f"see {token} here" for token in (*keys, long_key, *non_secrets)]
    actual = dict(
        collect_sorted_tuples(
            find_secrets(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            "secrets",
        )
    )
    assert (
        sum(
            actual[n] == [{"kind": "random", "start": 4, "end": 36}] for n in range(100)
        )
        >= 98
    )
    assert actual[100] == [{"kind": "random", "start": 4, "end": 300_004}]
    assert [texts[n] for n in range(101, len(texts)) if actual[n]] == []


def test_detects_single_case_random_strings_and_ignores_long_words(spark):
    # The keys are synthetic test data.
    rng = random.Random(0)
    tokens = ["".join(rng.choices(string.ascii_lowercase, k=32)) for _ in range(5)]
    keys = [
        key
        for token in tokens
        for key in (f"sk_{token}", token.upper(), token.title(), f"{token}42")
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "docs/internationalization/index",
        "x86_64-linux-gnu/libxkbcommon",
    ]
    texts = [*keys, *non_secrets]
    actual = dict(
        collect_sorted_tuples(
            find_secrets(create_documents_df(spark, enumerate(texts))),
            "text",
            "secrets",
        )
    )
    expected = {key: [{"kind": "random", "start": 0, "end": len(key)}] for key in keys}
    assert actual == {**expected, **{text: [] for text in non_secrets}}


def test_masks_overlapping_spans_once(spark):
    text = f'é token = "{"ab12" * 10}.x" and AKIA{"Q" * 16}'
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, text), (1, text), (None, None), (2, "")]),
        "secrets",
    )
    assert collect_sorted_tuples(
        mask_secrets(find_secrets(docs_df)), "text", "spans"
    ) == [
        (None, "mine"),
        ("", "mine"),
        *[('é token = "<secret>" and <secret>', "mine")] * 2,
    ]


def test_digest_uses_code_point_offsets_and_rejected_matches_are_not_rescanned(
    spark, tmp_path
):
    # The credentials and Unicode edge cases are synthetic test data.
    spans_by_text = {
        "\ufeff\x00\uffff\U0010ffff APIKEY':'abc.def": "assign:5:21",
        "token=token: abcdefgh": "",
        "to\u212aen=abcdefgh secret=\tabcdefgh": "",
        f"passwd=AKIA{'7' * 24}": "assign:0:35,access:7:35,hex:11:35",
    }
    report_df = document_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(spans_by_text))
    )
    digests = (
        hashlib.sha256(serialized.encode()).hexdigest()
        for serialized in spans_by_text.values()
    )
    assert collect_sorted_tuples(report_df, "doc_id", "base_sha256") == list(
        enumerate(digests)
    )
