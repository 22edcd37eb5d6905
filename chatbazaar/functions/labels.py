"""Dashboard display labels, with fallbacks for missing names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.functions.cleaning import or_default
from chatbazaar.functions.rules import DEFAULT_MESSAGE_TYPE

# Labels that dashboards expect.
UNNAMED_CHAT = "Chat Privado"
UNKNOWN_USER_PREFIX = "User "
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKDAYS = range(len(WEEKDAY_NAMES))


def chat_label(name: Column | str) -> Column:
    return or_default(name, UNNAMED_CHAT)


def user_label(username: str, user_id: str) -> Column:
    return F.coalesce(
        username, F.concat(F.lit(UNKNOWN_USER_PREFIX), F.col(user_id).cast("string"))
    )


def message_type_label(message_type: Column | str) -> Column:
    return F.coalesce(message_type, F.lit(DEFAULT_MESSAGE_TYPE))


def weekday_label(weekday: Column) -> Column:
    """Map a weekday index to its name, from 0 ('Mon') to 6 ('Sun')."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday)
