"""Normalize and truncate free-form text for the operational tables. Cleaning preserves nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.functions.rules import MAX_EMAIL, MAX_FULL_NAME, MAX_PHONE, MAX_USERNAME

# Messages longer than the first value become listing descriptions, truncated to the second.
DRAFT_DESCRIPTION_LENGTHS = (20, 500)


def truncate(text: Column, length: Column | int) -> Column:
    """Return the first `length` code points."""
    return F.left(text, F.lit(length))


def or_default(text: Column | str, default: str) -> Column:
    """Replace null or empty text with the default."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def clean_username(username: Column) -> Column:
    """Replace spaces with underscores and truncate to the length limit. Return null if empty."""
    return F.nullif(truncate(F.translate(username, " ", "_"), MAX_USERNAME), F.lit(""))


def add_username_suffix(base: Column, duplicate_index: Column) -> Column:
    """Append `_1`, `_2`, etc. (no suffix for index 0), truncating `base` so the result fits."""
    suffix = F.when(
        duplicate_index > 0, F.concat(F.lit("_"), duplicate_index.cast("string"))
    ).otherwise("")
    return F.concat(truncate(base, MAX_USERNAME - F.length(suffix)), suffix)


def clean_email(email: Column) -> Column:
    """Truncate the local part (before the first '@') so the address fits, preserving the domain."""
    at_position = F.instr(email, "@")
    domain_suffix = F.substr(email, at_position)
    max_local_length = F.greatest(F.lit(1), MAX_EMAIL - F.length(domain_suffix))
    return F.when(at_position == 0, truncate(email, MAX_EMAIL)).otherwise(
        F.concat(
            truncate(email, F.least(at_position - 1, max_local_length)), domain_suffix
        )
    )


def clean_full_name(full_name: Column) -> Column:
    return truncate(full_name, MAX_FULL_NAME)


def clean_phone(phone: Column) -> Column:
    """Keep only the digits and a leading '+'. Return null if the result is empty."""
    plus_prefix = F.regexp_extract(phone, r"\A\s*(\+)", 1)
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.nullif(truncate(F.concat(plus_prefix, digits), MAX_PHONE), F.lit(""))


def draft_description(content: Column) -> Column:
    """Draft a listing description from a message, or return null if the message is too short."""
    length_threshold, max_length = DRAFT_DESCRIPTION_LENGTHS
    return F.when(F.length(content) > length_threshold, truncate(content, max_length))
