"""Test that license matching ignores cosmetic changes but not substantive ones."""

from __future__ import annotations

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from chatbazaar.llm.license_catalog import ALL_RIGHTS_RESERVED
from chatbazaar.llm.license_scan import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples

# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_bundled_license(name):
    return (files("chatbazaar.llm") / "license_texts" / f"{name}.txt").read_text()


def test_detects_known_license_texts_and_notices(spark):
    mit = read_bundled_license("MIT")
    bsd = read_bundled_license("BSD-3-Clause")
    # The copyright holders are fictional.
    header = "/* Copyright (c) 2020 Ada Example\n * © Example Ltd.\n * All rights reserved.\n"
    commented_mit = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sublicence"), 50), " * "
    )
    reformatted_bsd = (
        bsd.replace("HOLDER OR", "OWNER OR").replace("1. ", "* ").replace("2. ", "(b) ")
    )
    notices = "Released under the MIT Licence!\r\nLicensed under CC BY-NC 4.0."
    cases = [
        (f"MIT License\n\n{mit}", "MIT", ["MIT"], "permissive"),
        (header + commented_mit.upper(), "MIT", ["MIT"], "permissive"),
        (
            reformatted_bsd.replace(" and ", " & "),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (mit.replace("free of charge", "for a fee"), None, [], None),
        (
            f"Intro\n\n{read_bundled_license('MPL-2.0')}\nOutro",
            None,
            ["MPL-2.0"],
            "copyleft",
        ),
        (
            f"{generate_text(1, 50_000)}\n{notices}",
            None,
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
        ),
        ("A poem\nAll rights reserved.", None, [ALL_RIGHTS_RESERVED], "proprietary"),
        ("This is not released under the MIT License.", None, [], None),
        *((text, None, [], None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(n, case[0]) for n, case in enumerate(cases)]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, rows[0]]), "lines", "license"
        )
    )
    assert collect_sorted_tuples(result_df.drop("canonical_sha256")) == [
        (n, *c[1:]) for n, c in enumerate(cases)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_handles_duplicate_blank_and_null_catalog_entries(spark, max_broadcast_bytes):
    catalog_rows = [
        *[("B", "permissive", "Do as you like.")] * 2,
        ("A", "house rules", "do as\nyou like"),
        ("Blank", "permissive", "..."),
        ("Null", None, None),
        (None, "permissive", "Nameless"),
    ]
    catalog_df = create_df(
        spark, "license string, category string, text string", catalog_rows
    )
    docs = create_documents_df(
        spark, [(None, "DO AS YOU LIKE"), (1, ""), (2, "Nameless")]
    )
    result_df = scan_licenses(docs, catalog_df, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_sorted_tuples(result_df.drop("canonical_sha256")) == [
        (None, "A", ["A", "B"], "house rules"),
        (1, None, [], None),
        (2, None, [], None),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no copies of the licences"
)
def test_matches_long_licenses_by_digest(spark):
    names = [
        "CC0-1.0",
        "Apache-2.0",
        "MPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "GPL-2.0",
        "GPL-3.0",
    ]
    file_names = [name.removesuffix(".0") if "GPL" in name else name for name in names]
    texts = {
        name: (SYSTEM_LICENSES_DIR / file).read_text()
        for name, file in zip(names, file_names)
    }
    apache = texts["Apache-2.0"]
    # The copyright holder is fictional.
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 Ada Example"
    )
    cases = [
        *texts.items(),
        (
            "Apache-2.0",
            apache_with_holder.replace("http:", "https:").replace("\n", "\r\n"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (None, apache.replace("irrevocable", "revocable")),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(text for _, text in cases))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "whole_text_license") == [
        (n, c[0]) for n, c in enumerate(cases)
    ]
