"""Named queries that run a streaming job over the stored feed and return its output table.

Each function reads ``ticket_feed`` as a stream with the declared schema, runs
the job with an ``availableNow`` trigger (process everything available, then
stop), and returns the table the job wrote. Outputs and checkpoints go to a
fresh folder below the session's checkpoint folder. Functions that take a
``run_folder`` resume there after the last committed batch.

Jobs that emit closed windows write a window only once the feed has passed it. When
the input ends, the windows still open are added as they stand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import changes, enrich, kpis, ranking, recovery, restatement, tables
from tickflow.plans.catalog import Catalog
from tickflow.schemas import FEED_SCHEMA, SALE_LINE_COLUMNS
from tickflow.session import materialize, use_rocksdb_state, work_dir
from tickflow.sources.feed import distinct_messages, read_feed_stream
from tickflow.streaming import closed_windows, jobs, sinks, stored_kpis, stored_windows
from tickflow.streaming.change_store import CompactedLog
from tickflow.streaming.recovery_store import RecoverableLines
from tickflow.streaming.sinks import KeyedTable


SALE_TIME_LATENESS = 600  # seconds that a window of sale time stays open after its end


class _Run:
    """Folders of one run of a streaming query; a run that is given its old folder goes on where it stopped."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or work_dir(spark, name)
        use_rocksdb_state(spark)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def _feed(cat: Catalog) -> DataFrame:
    return read_feed_stream(cat.spark, cat.path("ticket_feed"))


def _batch_lines(cat: Catalog, dims: enrich.Dimensions) -> DataFrame:
    return enrich.enrich_sale_lines(cat.messages(), dims)


def read_ticket_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each message once (redeliveries dropped), delivered through an exactly-once file sink."""
    cat, run = Catalog(spark, folder), _Run(spark, "read_ticket_stream")
    jobs.await_all(jobs.start_message_log(_feed(cat), run.path("messages"), run.checkpoint("messages")))
    return distinct_messages(spark.read.schema(FEED_SCHEMA).parquet(run.path("messages")))


def ingest_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tickets written by the streaming ingestion (rejects go to its quarantine table)."""
    cat, run = Catalog(spark, folder), _Run(spark, "ingest_ticket_feed")
    tickets = KeyedTable(run.path("tickets"), ["topic_partition", "msg_offset"], distinct_keys=True)
    quarantine = KeyedTable(run.path("quarantine"), ["topic_partition", "msg_offset"])
    jobs.await_all(jobs.start_ingest(_feed(cat), tickets, quarantine, run.checkpoint("ingest")))
    return tickets.read(spark)


def sale_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table kept by the streaming enrichment: latest arrival per (brand, ticket, position)."""
    cat, run = Catalog(spark, folder), _Run(spark, "sale_lines_table")
    lines = KeyedTable(run.path("sale_lines"), ["brand", "ticket_id", "item_pos"], ["arrival_ts", "topic_partition", "msg_offset"],
                       few_rewrites=True)
    quarantine = KeyedTable(run.path("quarantine"), ["topic_partition", "msg_offset", "item_pos"])
    jobs.await_all(jobs.start_enrichment(_feed(cat), cat.dimensions, lines, quarantine, run.checkpoint("facts")))
    return lines.read(spark).select(*tables.SALE_LINES_TABLE_COLUMNS)


def enrich_live_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines enriched per micro-batch against the hash as of each message's arrival."""
    cat, run = Catalog(spark, folder), _Run(spark, "enrich_live_dimensions")
    lines = KeyedTable(run.path("lines"), ["topic_partition", "msg_offset", "item_pos"], distinct_keys=True)
    quarantine = KeyedTable(run.path("quarantine"), ["topic_partition", "msg_offset", "item_pos"])
    jobs.await_all(jobs.start_enrichment(_feed(cat), cat.live_dimensions, lines, quarantine,
                                         run.checkpoint("enrich")))
    return lines.read(spark).select(*SALE_LINE_COLUMNS)


def _stored_windows(cat: Catalog, run: _Run, dims: enrich.Dimensions, *args, **options) -> stored_windows.StoredWindows:
    """Run the feed through windows worked out from stored lines."""
    out = stored_windows.StoredWindows(run.path("tables"), *args, **options)
    jobs.await_all(stored_windows.start_stored_windows(_feed(cat), lambda: dims, out, run.checkpoint("windows")))
    return out


def arrival_time_brand_sales(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Hourly brand revenue on arrival time, as a stream that upserts the hours it touches into a keyed table."""
    cat, run = Catalog(spark, folder), _Run(spark, "arrival_time_brand_sales", run_folder)
    out = _stored_windows(cat, run, cat.dimensions(), lambda lines: kpis.brand_sales_hourly(lines, "arrival_ts"), ["window_start", "brand"],
                          ["brand", "sale_ts", "price"], kpis.HOUR, time_col="arrival_ts")
    return out.windows.read(spark)


def arrival_time_store_sales_sliding(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Sliding per-store revenue on arrival time: 30-second panes upserted by key as the stream
    touches them, windows derived from the pane table."""
    cat, run = Catalog(spark, folder), _Run(spark, "arrival_time_store_sales_sliding", run_folder)
    dims, measures = cat.dimensions(), [kpis.LAST_ARRIVED_SALE, kpis.REVENUE]
    out = _stored_windows(cat, run, dims, lambda lines: kpis.pane_aggregate(lines, ["store_id"], measures, time_col="arrival_ts"),
                          ["store_id", "pane_start"], ["store_id", "sale_ts", "price"], kpis.SLIDE, time_col="arrival_ts")
    return kpis.store_sales_sliding_from_panes(out.windows.read(spark), dims.stores, measures, "arrival_ts")


def stream_brand_sales_watermarked(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Hourly brand revenue on sale time, each window emitted once after it closes.

    Those still open when the feed ends are added as they stand.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "stream_brand_sales_watermarked", run_folder)
    out = _stored_windows(cat, run, cat.dimensions(), kpis.brand_sales_hourly, ["window_start", "brand"], ["brand", "price"], kpis.HOUR,
                          lateness_seconds=SALE_TIME_LATENESS, once=True)
    still_open = out.still_open(spark)
    return out.windows.read(spark, still_open.schema).select(still_open.columns).unionByName(still_open)


def stream_store_sales_sliding(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Sliding per-store revenue on sale time: 30-second panes kept across restarts and
    upserted by key until they close; windows derived from the pane table."""
    cat, run = Catalog(spark, folder), _Run(spark, "stream_store_sales_sliding", run_folder)
    dims, measures = cat.dimensions(), tables.STORE_PANE_MEASURES
    out = _stored_windows(cat, run, dims, lambda lines: kpis.pane_aggregate(lines, ["store_id"], measures), ["store_id", "pane_start"],
                          ["store_id", "price"], kpis.SLIDE, lateness_seconds=SALE_TIME_LATENESS)
    return kpis.store_sales_sliding_from_panes(out.windows.read(spark), dims.stores, measures)


def stream_color_units_running(spark: SparkSession, folder: str) -> DataFrame:
    """Units per color kept as never-expiring stream state; the final count per color."""
    cat, run = Catalog(spark, folder), _Run(spark, "stream_color_units_running")
    lines = jobs.line_stream(_feed(cat), cat.dimensions())
    counts = lines.groupBy("color").agg(F.count(F.lit(1)).alias("units"), F.max("sale_ts").alias("last_sale_ts"))
    table = KeyedTable(run.path("colors"), ["color"], distinct_keys=True)
    jobs.await_all(sinks.upsert_by_key(counts, table, run.checkpoint("colors")))
    return table.read(spark).select("color", "units", "last_sale_ts")


def stream_top_colors(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Top five colors per sliding hour on arrival time, each window emitted once after it closes.

    The slowest partition closes the windows. Those still open when the feed ends are added as they stand.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "stream_top_colors", run_folder)
    dims = cat.dimensions()
    partitions = {row[0] for row in cat.feed().select("topic_partition").distinct().collect()}
    out = closed_windows.ClosedWindows(run.path("colors"), ["color"], [kpis.UNITS], ranking.top_colors, ["window_start", "rank"], partitions)
    jobs.await_all(closed_windows.start_closed_windows(_feed(cat), lambda: dims, out, run.checkpoint("colors")))
    still_open = out.still_open(spark)
    return out.closed.read(spark, still_open.schema).select(still_open.columns).unionByName(still_open)


def stream_dedup_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of first messages only: a ticket resent within the resend window is processed once."""
    cat, run = Catalog(spark, folder), _Run(spark, "stream_dedup_tickets")
    lines = jobs.deduplicated_line_stream(_feed(cat), cat.dimensions())
    table = KeyedTable(run.path("lines"), ["topic_partition", "msg_offset", "item_pos"], distinct_keys=True)
    jobs.await_all(sinks.upsert_by_key(lines, table, run.checkpoint("lines"), output_mode="append"))
    return table.read(spark).select("topic_partition", "msg_offset", "item_pos", "ticket_id", "arrival_ts",
                                    "sale_ts", "store_id", "brand", "product_id", "price")


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The generic keyed sink at work: per-store 30-second panes streamed into a table keyed by
    (store_id, pane_start), re-written as they change, and the stored store table (the
    latest-ending window per brand and store) read from it."""
    cat, run = Catalog(spark, folder), _Run(spark, "upsert_by_key")
    dims = cat.dimensions()
    panes = jobs.pane_stream(jobs.sale_time_line_stream(_feed(cat), dims), ["store_id"],
                             tables.STORE_PANE_MEASURES)
    table = KeyedTable(run.path("store_panes"), ["store_id", "pane_start"], distinct_keys=True)
    jobs.await_all(sinks.upsert_by_key(panes, table, run.checkpoint("store_panes")))
    return tables.store_table_from_panes(table.read(spark), dims.stores)


def ticket_control_job(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Run the whole application over the feed and return its flagship table (hourly brand revenue).

    One stage parses and enriches each message once, and keeps the fact table, the quarantine and all five KPI tables.
    """
    out = _stored_kpis(spark, folder, "ticket_control_job", stored_kpis.SOURCES, run_folder)
    return out.read(spark, stored_kpis.BRAND)


def kpi_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the fact table and the five KPI tables in batch over the whole stored feed.

    Each table is written as a fresh snapshot (replacing a stream's output);
    the result lists every table written with its row count, read back from storage.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "kpi_backfill")
    written = backfill_tables(cat, run.root)
    counts = [spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"),
                                                                  F.col("count").alias("rows"))
              for name, path in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def backfill_tables(cat: Catalog, root: str) -> dict[str, str]:
    """Write the six result tables computed in batch under ``root``; returns name -> path."""
    dims = cat.dimensions()
    lines = materialize(_batch_lines(cat, dims))
    outputs = {
        "sale_lines": tables.sale_lines_table(lines),
        "store_sales": tables.store_sales_table(lines, dims.stores),
        "product_units": tables.product_units_table(lines),
        "color_units": tables.color_units_table(lines),
        "country_sales": tables.country_sales_table(kpis.country_sales_hourly(lines)),
        "brand_sales": tables.brand_sales_table(kpis.brand_sales_hourly(lines)),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = os.path.join(root, name)
        df.write.mode("overwrite").parquet(paths[name])
    return paths


# ---- stored KPI tables ---------------------------------------------------------

def _stored_kpis(spark: SparkSession, folder: str, name: str, sources: tuple[str, ...], run_folder: str | None,
                 live: bool = False) -> stored_kpis.StoredKpis:
    cat, run = Catalog(spark, folder), _Run(spark, name, run_folder)
    out = stored_kpis.StoredKpis(run.path("tables"), sources)
    jobs.await_all(stored_kpis.start_stored_kpis(_feed(cat), cat.live_dimensions if live else cat.dimensions, out,
                                                 run.checkpoint("kpis")))
    return out


def live_kpi_tables(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """All five KPI tables, kept by the stage that writes the fact table, under the hash as of each message's arrival."""
    return stored_kpis.all_kpi_rows(spark, _stored_kpis(spark, folder, "live_kpi_tables", stored_kpis.SOURCES, run_folder, True))


def store_sales_table(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Revenue per brand and store, upserted as every sliding hour overwrites it."""
    return _stored_kpis(spark, folder, "store_sales_table", (stored_kpis.STORE,), run_folder).read(spark, stored_kpis.STORE)


def product_units_table(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Units per hour of last sale and product group, upserted as every sliding hour overwrites them."""
    return _stored_kpis(spark, folder, "product_units_table", (stored_kpis.PRODUCT,), run_folder).read(spark, stored_kpis.PRODUCT)


def color_units_table(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Units per hour of last sale and color, upserted as every sliding hour overwrites them."""
    return _stored_kpis(spark, folder, "color_units_table", (stored_kpis.COLOR,), run_folder).read(spark, stored_kpis.COLOR)


def country_sales_table(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Hourly revenue per country, upserted."""
    return _stored_kpis(spark, folder, "country_sales_table", (stored_kpis.COUNTRY,), run_folder).read(spark, stored_kpis.COUNTRY)


def brand_sales_table(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Hourly revenue per brand, upserted."""
    return _stored_kpis(spark, folder, "brand_sales_table", (stored_kpis.BRAND,), run_folder).read(spark, stored_kpis.BRAND)


def restate_late_hours(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Correct the hourly brand and country totals, stored when their hours closed, for tickets that came later.

    Only rows of hours with late lines are written, and only if they change.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "restate_late_hours", run_folder)
    lines = materialize(_batch_lines(cat, cat.dimensions()))
    late = materialize(restatement.late_hour_totals(lines))
    for name, hourly in (("brand", lambda df: tables.brand_sales_table(kpis.brand_sales_hourly(df))),
                         ("country", lambda df: tables.country_sales_table(kpis.country_sales_hourly(df)))):
        table = KeyedTable(run.path(name), ["hour", name])
        right = hourly(lines)
        if table.read(spark, right.schema).isEmpty():
            table.write_batch(hourly(lines.where(~restatement.is_late())), 0)
        changed = materialize(restatement.changed_rows(table.read(spark), right, late, name))
        if not changed.isEmpty():
            table.correct(changed)
    return late


def compact_change_log(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Compact the change log into the cell versions still held; a later run takes in only the changes since."""
    run = _Run(spark, "compact_change_log", run_folder)
    return CompactedLog(run.path("cells")).compact(Catalog(spark, folder).cell_mutations())


# ---- rejects that became usable ---------------------------------------------------

def reprocess_quarantine(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Sale lines recovered from the quarantine once edits of the lookup hash had supplied what was missing.

    The feed is enriched as a stream, under the hash as of each message's arrival. Then the
    rejects are tried again, and those that have become usable move to the fact table.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "reprocess_quarantine", run_folder)
    out, live = RecoverableLines(run.path("tables")), cat.live_dimensions()
    jobs.await_all(jobs.start_enrichment(_feed(cat), lambda: live, out.lines, out.quarantine, run.checkpoint("enrich")))
    return out.recover(cat.messages(), live)


def settle_daily_sales(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Each store's revenue by day: counted live, recovered from the quarantine, and less what resent tickets counted again.

    The figures are kept in a table of which a later run writes only the rows that changed.
    """
    cat, run = Catalog(spark, folder), _Run(spark, "settle_daily_sales", run_folder)
    live = cat.live_dimensions()
    items = materialize(recovery.items_to_settle(recovery.items_at_arrival(cat.messages(), live)))
    settled = materialize(recovery.daily_settlement(recovery.lines_at_arrival(items), recovery.recovered_lines(items, live)))
    table = KeyedTable(run.path("settled"), ["day", "store_id"])
    changed = settled.exceptAll(table.read(spark, settled.schema).select(settled.columns))
    if not changed.isEmpty():
        table.correct(changed)
    return table.read(spark, settled.schema).select(settled.columns)


# ---- results of one pass, stored together with what it refused ----------------------

def _enriched_feed(spark: SparkSession, folder: str, name: str, run_folder: str | None) -> stored_kpis.StoredKpis:
    cat, run = Catalog(spark, folder), _Run(spark, name, run_folder)
    out = stored_kpis.StoredKpis(run.path("tables"), ())
    out.write_batch(cat.feed(), cat.dimensions(), 0)
    return out


def enrich_sale_lines(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """All enriched sale lines; messages and items that cannot be used go to the quarantine table beside them."""
    return _enriched_feed(spark, folder, "enrich_sale_lines", run_folder).lines.batch(spark, 0).select(*SALE_LINE_COLUMNS)


def rejected_records(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """The quarantine table that enriching the feed leaves, with a reason for each message and item."""
    return _enriched_feed(spark, folder, "rejected_records", run_folder).quarantine.batch(spark, 0)


def apply_changes(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Every cell's current value after the whole change log, as a stored table; invalid changes go to a quarantine table."""
    run, log = _Run(spark, "apply_changes", run_folder), Catalog(spark, folder).cell_mutations()
    KeyedTable(run.path("quarantine"), ["seq"]).write_batch(changes.invalid_changes(log), 0)
    cells = KeyedTable(run.path("cells"), changes.CELL)
    cells.write_batch(changes.apply_changes(log), 0)
    return cells.batch(spark, 0)
