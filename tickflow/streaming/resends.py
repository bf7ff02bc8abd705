"""State function that keeps the first message of every ticket and drops resends.

It takes tickets in groups, each with one state: a call and a state for every
single ticket would cost far more than the work itself.

Runs inside ``applyInPandasWithState``. It imports nothing from the rest of
the package and is shipped to executors by value, so workers do not need the
package installed.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# A resent ticket within this many seconds of its first message is a repeat.
RESEND_WINDOW_SECONDS = 600

MESSAGE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType()),
    StructField("arrival_ts", TimestampType()), StructField("ticket_id", LongType()),
    StructField("store_id", LongType()), StructField("sale_ts", TimestampType()),
    StructField("payment_method", StringType()), StructField("items", ArrayType(StringType())),
    StructField("items_quoted", ArrayType(BooleanType())),
    StructField("value", StringType()), StructField("status", StringType()),
])
STATE_SCHEMA = StructType([StructField("ticket_ids", ArrayType(LongType())),
                           StructField("first_arrivals_us", ArrayType(LongType()))])


def first_message_per_ticket(key, batches, state):
    """Keep each ticket's earliest-arriving message; drop later ones while the ticket is remembered.

    A ticket is remembered until the watermark passes its first arrival plus
    the resend window, so the state stays bounded.
    """
    remembered = dict(zip(*state.get)) if state.exists else {}
    if not state.hasTimedOut:
        order = ["arrival_ts", "topic_partition", "msg_offset"]
        first = None
        for rows in batches:
            rows = rows[~rows["ticket_id"].isin(remembered)]
            rows = rows if first is None else pd.concat([first, rows], ignore_index=True)
            first = rows.sort_values(order, kind="stable").drop_duplicates("ticket_id")
        arrivals_us = first["arrival_ts"].astype("datetime64[us]").astype("int64")
        remembered.update(zip(first["ticket_id"].tolist(), arrivals_us.tolist()))
        if len(first):
            yield first[MESSAGE_SCHEMA.names]
    window_us = RESEND_WINDOW_SECONDS * 1_000_000
    forgotten_us = state.getCurrentWatermarkMs() * 1000 + 999 - window_us
    remembered = {ticket: us for ticket, us in remembered.items() if us > forgotten_us}
    if remembered:
        state.update((list(remembered), list(remembered.values())))
        state.setTimeoutTimestamp((min(remembered.values()) + window_us) // 1000)
    elif state.exists:
        state.remove()


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
