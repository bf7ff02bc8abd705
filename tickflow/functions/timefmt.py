"""Time buckets and UTC text formats.

Buckets are computed on epoch microseconds, so they are aligned to the UTC
epoch and half-open whatever the session time zone is. Text formats are
rendered in UTC for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR_SECONDS = 3600

# Formats of the stored tables: a full sale time, and the hour prefix of row keys.
SALE_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
HOUR_PREFIX_FORMAT = "yyyy/MM/dd HH"


def bucket_start(ts: Column, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``size_seconds`` holding ``ts``."""
    size = F.lit(size_seconds * MICROS).cast("bigint")
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(offset_seconds * MICROS).cast("bigint"), size))


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, HOUR_SECONDS)


def shift_seconds(ts: Column, seconds) -> Column:
    """``ts`` moved by a whole number of seconds (a literal or a column)."""
    amount = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(ts) + amount * F.lit(MICROS).cast("bigint"))


def utc_format(ts: Column, fmt: str) -> Column:
    """Render a timestamp in UTC, independent of the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), fmt)


def sale_time_text(ts: Column) -> Column:
    return utc_format(ts, SALE_TIME_FORMAT)


def hour_prefix(ts: Column) -> Column:
    """The hour of ``ts`` as ``yyyy/MM/dd HH`` followed by one space."""
    return F.concat(utc_format(ts, HOUR_PREFIX_FORMAT), F.lit(" "))


def parse_sale_time_text(text: Column) -> Column:
    """Read ``yyyy/MM/dd HH:mm:ss`` as a UTC time; null when it does not match."""
    local = F.try_to_timestamp(text, F.lit(SALE_TIME_FORMAT)).cast("timestamp_ntz")
    return F.when(text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp"))
