"""Structured Streaming jobs over the ticket feed.

Every job reads the feed as a stream with the declared schema (a Parquet
folder here, or Kafka through :func:`tickflow.sources.feed.read_kafka_feed`),
keeps its progress in a checkpoint so a restart resumes after the last
committed batch, and writes through sinks that make a re-run batch harmless.

No message is dropped for arriving late: a partition may lag behind the others
by hours after an outage. Tables keyed by message position need no removal of
redeliveries, since a copy overwrites itself; aggregates drop them by position,
remembering every position in the state store. Queries that emit closed windows
of sale time set a watermark on the enriched lines, so that rejected tickets never move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickflow.operators import enrich
from tickflow.operators.ingest import accepted_tickets, parse_tickets
from tickflow.schemas import MESSAGE_KEY, MONEY
from tickflow.sources.feed import distinct_messages
from tickflow.streaming import resends
from tickflow.streaming.sinks import KeyedTable

# How long ticket ids are remembered, by arrival time, to recognise resends.
RESEND_MEMORY = "2 days"
TICKET_GROUPS = 1024
# Lateness allowance of sale-time windows.
SALE_TIME_LATENESS = "10 minutes"


def distinct_message_stream(feed: DataFrame) -> DataFrame:
    """The feed with redeliveries of one (partition, offset) dropped, however late they or the originals are."""
    return feed.dropDuplicates(MESSAGE_KEY)


def line_stream(feed: DataFrame, dims: enrich.Dimensions) -> DataFrame:
    """Enriched sale lines of a feed stream, by stream-static joins without a shuffle of their own."""
    return enrich.enrich_sale_lines(distinct_message_stream(feed), dims)


def sale_time_line_stream(feed: DataFrame, dims: enrich.Dimensions,
                          lateness: str = SALE_TIME_LATENESS) -> DataFrame:
    """Enriched sale lines watermarked on sale time with the lateness allowance.

    The watermark follows the lines themselves: a ticket that yields no line,
    such as one of an unknown store dated ahead, does not close any window.
    """
    return line_stream(feed, dims).withWatermark("sale_ts", lateness)


def await_all(*queries) -> None:
    """Wait for queries (started with an ``availableNow`` trigger) and surface failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def _window_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end")) \
        .drop("window")


# ---- message log and ingestion ---------------------------------------------

def start_message_log(feed: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append the feed to a Parquet file sink (exactly-once via its commit log).

    Redeliveries are kept; read the log through ``distinct_messages``.
    """
    return (feed.writeStream.format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_ingest(feed: DataFrame, tickets: KeyedTable, quarantine: KeyedTable, checkpoint: str,
                 trigger: dict | None = None):
    """Validate every message: valid tickets to ``tickets``, rejects with their reason to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_tickets(distinct_messages(batch)).persist()
        try:
            tickets.write_batch(accepted_tickets(parsed).select(
                "topic_partition", "msg_offset", "arrival_ts", "ticket_id", "store_id", "sale_ts",
                "payment_method", "items"), batch_id)
            quarantine.write_batch(parsed.filter(F.col("status").isNotNull()).select(
                "topic_partition", "msg_offset", F.lit(None).cast("int").alias("item_pos"), "arrival_ts",
                F.col("status").alias("reason"), F.col("value").alias("payload")), batch_id)
        finally:
            parsed.unpersist()

    return (feed.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# ---- enrichment with dimensions re-read every batch ------------------------

def start_enrichment(feed: DataFrame, load_dimensions, lines: KeyedTable, quarantine: KeyedTable,
                     checkpoint: str, trigger: dict | None = None):
    """Enrich every micro-batch with dimensions loaded for that batch, writing lines and rejects.

    ``load_dimensions()`` is called per batch, so edits to the lookup tables
    are picked up without restarting; with versioned dimensions each message
    sees the hash as of its arrival.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        dims = load_dimensions()
        classified = enrich.without_used_texts(enrich.classify_messages(distinct_messages(batch), dims)).persist()
        try:
            items = enrich.classify_items(classified, dims)
            lines.write_batch(enrich.lines_from_items(items), batch_id)
            quarantine.write_batch(enrich.rejected_from(classified, items), batch_id)
        finally:
            classified.unpersist()

    return (feed.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# ---- windowed KPIs -----------------------------------------------------------

def tumbling_stream(lines: DataFrame, keys: list[str], time_col: str = "sale_ts", size: str = "1 hour",
                    lateness: str | None = None) -> DataFrame:
    """Revenue and last sale per tumbling window and key, on a stream.

    ``lines`` must already carry a watermark on ``time_col`` unless ``lateness`` is given.
    """
    src = lines.withWatermark(time_col, lateness) if lateness else lines
    last = (F.max("sale_ts") if time_col == "sale_ts"
            else F.max_by("sale_ts", F.struct("arrival_ts", "topic_partition", "msg_offset", "item_pos")))
    agg = src.groupBy(F.window(time_col, size), *keys).agg(
        last.alias("last_sale_ts"), F.sum("price").cast(MONEY).alias("revenue"))
    return _window_columns(agg).select("window_start", "window_end", *keys, "last_sale_ts", "revenue")


def pane_stream(lines: DataFrame, keys: list[str], measures: list, slide: str = "30 seconds",
                time_col: str = "sale_ts") -> DataFrame:
    """Partial results per key and 30-second pane of ``time_col``, on a stream.

    State holds one row per open pane and key, a 120th of what one-hour
    windows sliding every 30 s would hold; windows are derived from the pane
    table with the batch operators. A line is dropped only when its pane has
    closed, so every line within the lateness allowance counts in all its windows.
    """
    aggs = [c for m in measures for c in m.partial()]
    agg = lines.groupBy(F.window(time_col, slide), *keys).agg(*aggs)
    partials = [c for m in measures for c in ([m.name] + ([f"{m.name}__ord"] if m.kind == "max_by" else []))]
    return agg.select(*keys, F.col("window.start").alias("pane_start"), *partials)


# ---- ticket-level de-duplication --------------------------------------------

def first_ticket_messages(feed: DataFrame) -> DataFrame:
    """Accepted messages without resends: a ticket id seen again within the resend window is dropped.

    Per ticket id, a state function keeps the earliest-arriving message of
    each batch unless the ticket is already remembered; state expires with the
    arrival-time watermark, so it stays bounded. Tickets share their state in
    ``TICKET_GROUPS`` groups by hash.
    """
    parsed = parse_tickets(distinct_message_stream(feed).withWatermark("arrival_ts", RESEND_MEMORY))
    accepted = accepted_tickets(parsed).select(*resends.MESSAGE_SCHEMA.names)
    grouped = accepted.withColumn("ticket_group", F.pmod(F.xxhash64("ticket_id"), F.lit(TICKET_GROUPS)))
    return grouped.groupBy("ticket_group").applyInPandasWithState(
        resends.first_message_per_ticket, resends.MESSAGE_SCHEMA, resends.STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)


def deduplicated_line_stream(feed: DataFrame, dims: enrich.Dimensions) -> DataFrame:
    """Enriched lines of first messages only (resent tickets processed once)."""
    classified = enrich.classify_parsed(first_ticket_messages(feed), dims)
    return enrich.lines_from_items(enrich.classify_items(classified, dims))
