"""Parsing and validating ticket messages.

``parse_tickets`` keeps every message with a parse status; ``accepted_tickets``
keeps the valid ones. Both work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.tickets import parse_ticket_frame

TICKET_COLUMNS = ["ticket_id", "store_id", "sale_ts", "payment_method", "items"]


def parse_tickets(messages: DataFrame) -> DataFrame:
    """Add ``ticket_id, store_id, sale_ts, payment_method, items, items_quoted, status`` to each message.

    ``status`` is null for a valid ticket, else ``malformed_json``,
    ``missing_field`` or ``bad_field``. The message columns are kept.
    """
    return parse_ticket_frame(messages)


def accepted_tickets(parsed: DataFrame) -> DataFrame:
    """Messages whose five fields are present and valid."""
    return parsed.filter(F.col("status").isNull())


def ingest_view(parsed: DataFrame) -> DataFrame:
    """Accepted tickets in the columns of the ticket table."""
    return accepted_tickets(parsed).select(
        "topic_partition", "msg_offset", "arrival_ts", *TICKET_COLUMNS)
