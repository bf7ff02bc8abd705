"""Strict reading of numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import MONEY

# An integer written as text: an optional minus sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A dot-decimal number: optional minus sign, digits, optionally a dot and more digits.
# A decimal comma, an empty string or surrounding spaces are not numbers.
DOT_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_integer_text(col: Column) -> Column:
    return col.rlike(INTEGER_TEXT)


def integer_text_to_long(col: Column) -> Column:
    """The text as a 64-bit integer, or null when it is not strictly an integer or overflows."""
    return F.when(is_integer_text(col), col.try_cast("bigint"))


def is_dot_decimal(col: Column) -> Column:
    return col.rlike(DOT_DECIMAL_TEXT)


def dot_decimal_to_money(col: Column) -> Column:
    """A dot-decimal text rounded half up to cents, else null."""
    return F.when(is_dot_decimal(col), col.try_cast(MONEY))
