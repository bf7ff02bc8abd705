"""Column expressions shared by the operators. All run inside the JVM."""

from tickflow.functions.numbers import dot_decimal_to_money, integer_text_to_long, is_dot_decimal, is_integer_text
from tickflow.functions.tickets import parse_ticket_frame
from tickflow.functions.timefmt import bucket_start, hour_start, utc_format

__all__ = [
    "bucket_start", "dot_decimal_to_money", "hour_start", "integer_text_to_long", "is_dot_decimal",
    "is_integer_text", "parse_ticket_frame", "utc_format",
]
