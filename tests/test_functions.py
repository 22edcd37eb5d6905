"""Tests for column functions. All addresses, phone numbers and malformed JSON are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chatbazaar.functions import cleaning, jsontext, numbers, rules, terms, times
from tests.support import parse_utc, create_df, collect_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input in `cases` to its output."""

    def assert_cases(column_fn, cases, sql_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        df = create_df(
            spark,
            f"place int, value {sql_type}",
            enumerate(value for value, _ in cases),
        )
        results = collect_sorted_tuples(
            df.select("place", column_fn(F.col("value")).alias("result"))
        )
        assert [
            (value, result) for (value, _), (_, result) in zip(cases, results)
        ] == cases

    return assert_cases


def test_clean_username_replaces_spaces_and_truncates(check):
    check(
        cleaning.clean_username,
        {"a b ": "a_b_", "🙂" * 60: "🙂" * 50, "": None, None: None},
    )


def test_suffixed_username_stays_within_max_length(check):
    base = F.lit("u" * 50)
    cases = {0: "u" * 50, 1: "u" * 48 + "_1", 10: "u" * 47 + "_10"}
    check(lambda suffix: cleaning.add_username_suffix(base, suffix), cases, "bigint")


def test_clean_email_preserves_domain_when_truncating(check):
    cases = {
        "a" * 120 + "@example.com": "a" * 88 + "@example.com",
        "abc@" + "d" * 150: "a@" + "d" * 150,
        "n" * 120: "n" * 100,
        "a@b@c.example": "a@b@c.example",
        "@b": "@b",
        None: None,
    }
    check(cleaning.clean_email, cases)


def test_clean_phone_keeps_digits_and_leading_plus(check):
    cases = {
        "+1 (555) 010-2030": "+15550102030",
        " \t+5": "+5",
        " 555x12": "55512",
        "5+5": "55",
        "+" + "1" * 30: "+" + "1" * 19,
        "+": "+",
        "abc٣": None,
        None: None,
    }
    check(cleaning.clean_phone, cases)


def test_draft_description_skips_short_messages_and_truncates(check):
    check(
        cleaning.draft_description,
        {"x" * 20: None, "x" * 21: "x" * 21, "é" * 501: "é" * 500},
    )


def test_email_format_validation(check):
    valid = ["a@b.c", "a.b@c..d", "é@ü.ñ", "a@b.c."]
    invalid = [
        "a@b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@@b.c",
        "a b@c.d",
        "a@b.c\n",
        "a" * 97 + "@b.c",
    ]
    check(
        rules.valid_email,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False), None: None},
    )


def test_timestamp_parsing_is_strict_and_defaults_to_utc(check, cluster_like):
    invalid = ["2024-02-30T10:00:00Z", "2024-01-01", "2024", "10:30", "now", "", None]
    cases = {
        "2024-01-01T10:00:00": parse_utc("2024-01-01T10:00"),
        "2024-01-01 10:00:00.5Z": parse_utc("2024-01-01T10:00:00.5"),
        "2024-01-01T23:30:00-06:00": parse_utc("2024-01-02T05:30"),
        "2024-01-01T10:00:00+0530": parse_utc("2024-01-01T04:30"),
        "2024-01-01T10:00+01": parse_utc("2024-01-01T09:00"),
        "2024-01-01T10:00": parse_utc("2024-01-01T10:00"),
    }
    check(times.parse_instant, {**cases, **dict.fromkeys(invalid)})


def test_date_parts_use_utc_regardless_of_session_time_zone(check, cluster_like):
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2024-02-29T23:59:59.999999",
        "2024-03-01T00:00",
    ]
    dates = [date(1969, 12, 31), date(2024, 2, 29), date(2024, 3, 1)]
    check(times.utc_date, list(zip(timestamps, dates)), "timestamp")
    check(times.utc_hour, list(zip(timestamps, [23, 23, 0])), "timestamp")
    check(
        times.utc_month,
        [(t, d.replace(day=1)) for t, d in zip(timestamps, dates)],
        "timestamp",
    )


def test_integer_division_is_exact_for_large_and_negative_values(check):
    values = [2**62 + 1, -7, 0, 9]
    check(lambda n: numbers.floor_div(n, 3), {n: n // 3 for n in values}, "bigint")
    check(lambda n: numbers.ceil_div(n, 3), {n: -(-n // 3) for n in values}, "bigint")


def test_mean_price_rounds_half_up(spark):
    half_cent_df = spark.range(5_000).selectExpr(
        "id", "CAST((6 * id + 3) / 100 AS decimal(20,2)) AS total", "6L AS n"
    )
    cents = numbers.mean_price("total", "n").cast("decimal(10,2)") * 100
    assert half_cent_df.filter(cents != F.col("id") + 1).isEmpty()


def test_strict_json_requires_single_well_formed_value(check):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1}}',
        '{"a":1}]',
        "1,2",
        "{'a':1}",
        "NaN",
        "",
        None,
    ]
    check(
        lambda text: F.to_json(jsontext.parse_strict_json(text)),
        {' {"a": 1}\n': '{"a":1}', "[]": "[]", **dict.fromkeys(malformed)},
    )


def test_json_values_are_not_coerced(check):
    def parse_as(sql_type):
        return lambda text: jsontext.cast_variant(
            jsontext.parse_strict_json(text), sql_type
        )

    non_bigints = ['"7"', "7.0", "7.5", "1e2", "true", "null", "[7]", str(2**63)]
    check(
        parse_as("bigint"),
        {"-7": -7, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(non_bigints)},
    )
    check(parse_as("string"), {'"\\u00e9\\n"': "é\n", '""': "", "5": None, "{}": None})
    check(parse_as("boolean"), {"false": False, '"true"': None, "1": None})
    prices = {
        "2.675": Decimal("2.68"),
        '"12.505"': Decimal("12.51"),
        "-2.345": Decimal("-2.35"),
    }
    check(
        parse_as("decimal(10,2)"),
        {**prices, **dict.fromkeys(['"ask"', "true", "99999999.995"])},
    )


def test_image_urls_must_be_string_arrays(check):
    invalid = [
        '{"x":1}',
        "a,b",
        "",
        " ",
        "null",
        '["a"',
        "[1]",
        '["a",null]',
        '[["a"]]',
        None,
    ]
    cases = {' ["b","a","b"]\n': ["b", "a", "b"], "[]": []}
    check(jsontext.parse_string_array, {**cases, **dict.fromkeys(invalid)})
    encode_cases = [(["é"], '["é"]'), ([], None), (None, None)]
    check(jsontext.encode_string_array, encode_cases, "array<string>")


def test_search_terms_support_wildcards_and_escapes(check):
    text = F.lit("ÚNICO 20% off\nmk_2 🙂 a\\")
    matching = [
        "único",
        "20\\%",
        "off_mk",
        "ú%mk\\_2",
        "2 _ a",
        "\\o\\ff",
        "a\\",
        "a\\\\",
        "",
    ]
    non_matching = ["unico", "2\\%", "off\\_mk", "2 __ a", "a\\\\\\"]
    check(
        lambda term: terms.matches_any(terms.build_like_pattern(term), text),
        {**dict.fromkeys(matching, True), **dict.fromkeys(non_matching, False)},
    )
