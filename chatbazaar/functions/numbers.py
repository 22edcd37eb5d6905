"""Exact monetary arithmetic and division helpers that are safe on empty groups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.schemas import MONEY_TOTAL


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, avoiding the precision loss of floating-point division."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_money_total(amount: Column | str) -> Column:
    return or_zero(amount).cast(MONEY_TOTAL)


def mean_price(total: str, count: str) -> Column:
    """Return the double nearest to total / count, or 0 if there are no prices.

    Dividing in whole cents keeps both operands exact, so a mean that falls on half a cent still
    rounds up when it is stored as a decimal.
    """
    return ratio((F.col(total) * 100).cast("double"), F.col(count) * 100)


def price_literal(amount: Decimal | float | int | str) -> Column:
    """Build a decimal literal from a price's string form to avoid binary floating-point error."""
    return F.lit(Decimal(str(amount)))
