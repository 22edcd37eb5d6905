"""The service's field-level rules, shared by request validation and data-quality checks.

Every rule returns null for null input. The caller decides whether null is acceptable: see
`required` and `is_null_or_valid`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values, defaults and length limits (in code points) that the service enforces.
CHAT_TYPES = ("private", "group")
LISTING_STATUSES = ("active", "sold", "cancelled", "pending")
DEFAULT_MESSAGE_TYPE = "text"
DEFAULT_CURRENCY = "USD"
MIN_USERNAME = 3
MAX_USERNAME = 50
MAX_EMAIL = 100
MAX_FULL_NAME = 100
MAX_PHONE = 20
MAX_CATEGORY_NAME = 100
MAX_TITLE = 200
MAX_CURRENCY = 3
MIN_CHAT_MEMBERS = 2


def required(rule: Column) -> Column:
    """Return whether the value is non-null and satisfies the rule."""
    return F.coalesce(rule, F.lit(False))


def is_null_or_valid(rule: Column) -> Column:
    """Return whether the value is null or satisfies the rule."""
    return F.coalesce(rule, F.lit(True))


def is_valid_username(username: Column) -> Column:
    return F.length(username).between(MIN_USERNAME, MAX_USERNAME)


def is_valid_full_name(full_name: Column) -> Column:
    return F.length(full_name).between(1, MAX_FULL_NAME)


def valid_email(email: Column) -> Column:
    """Check the length and require a local part, one '@', a dotted domain and no whitespace."""
    return (F.length(email) <= MAX_EMAIL) & email.rlike(r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z")


def is_valid_chat_type(chat_type: Column) -> Column:
    return chat_type.isin(*CHAT_TYPES)


def is_valid_content(content: Column) -> Column:
    return content != ""


def is_valid_category_name(name: Column) -> Column:
    return F.length(name).between(1, MAX_CATEGORY_NAME)


def is_valid_title(title: Column) -> Column:
    return F.length(title).between(1, MAX_TITLE)


def is_valid_currency(currency: Column) -> Column:
    return F.length(currency) <= MAX_CURRENCY


def is_valid_price(price: Column) -> Column:
    return price > 0


def is_valid_status(status: Column) -> Column:
    return status.isin(*LISTING_STATUSES)
