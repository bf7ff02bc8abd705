"""The fact table and the stored KPI tables, kept current by one stage.

Every micro-batch is enriched with the lookup hash as its loader gives it, so the
sale lines and all KPIs follow an edit together. The lines are upserted by their
place in the feed. Then the hours that the batch touched are worked out anew from
the stored lines, and their rows are upserted into the KPI tables. A message that
arrives twice, however late, a replayed batch and a restart therefore change
nothing, and no state grows with the number of messages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.timefmt import MICROS, bucket_start, hour_start, shift_seconds
from tickflow.operators import enrich, kpis, tables
from tickflow.schemas import LINE_KEY, STORE_COLUMNS
from tickflow.sources.feed import distinct_messages
from tickflow.streaming.sinks import KeyedTable

STORE, BRAND, COUNTRY, PRODUCT, COLOR = SOURCES = ("store", "brand", "country", "product", "color")
_EARLIEST = ["sale_ts", "ticket_id", "item_pos", "topic_partition", "msg_offset"]
# What the KPI tables need of a stored line, beside its key.
_KPI_INPUT = ["sale_ts", "ticket_id", "store_id", *STORE_COLUMNS, "price", "model", "product_class", "color"]
_TABLE_KEYS = {BRAND: ["hour", "brand"], COUNTRY: ["hour", "country"], COLOR: ["hour", "color"],
               PRODUCT: ["hour", "brand", "model", "product_class"], STORE: ["store_id"]}


def _day(hour):
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), hour), "yyyyMMdd")


def store_panes(lines: DataFrame) -> DataFrame:
    """Revenue per store and 30-second pane, with the attributes of the pane's earliest line."""
    first = F.min_by(F.struct(*STORE_COLUMNS), F.struct(*_EARLIEST)).alias("attributes")
    pane = bucket_start(F.col("sale_ts"), kpis.SLIDE).alias("pane_start")
    return lines.groupBy("store_id", pane).agg(first, *[c for m in tables.STORE_PANE_MEASURES for c in m.partial()])


def store_rows_from_panes(panes: DataFrame) -> DataFrame:
    """The stored store table, keyed by brand and store, where a store may change its attributes.

    A window takes the attributes of its earliest line. So the last window that
    writes a brand's row is the hour from the last pane that begins with that brand.
    """
    hour = Window.partitionBy("store_id").orderBy(F.unix_micros("pane_start")).rangeBetween(0, kpis.HOUR * MICROS - 1)
    windows = panes.select("store_id", "pane_start", "attributes", F.max("last_sale_ts").over(hour).alias("last_sale_ts"),
                           F.sum("revenue").over(hour).alias("revenue"))
    latest = windows.groupBy("store_id", F.col("attributes.brand").alias("_brand")).agg(
        F.max_by(F.struct("pane_start", "attributes", "last_sale_ts", "revenue"), "pane_start").alias("w"))
    return latest.select(
        "w.attributes.brand", "store_id", *[f"w.attributes.{c}" for c in STORE_COLUMNS if c != "brand"],
        shift_seconds(F.col("w.pane_start"), kpis.HOUR).alias("window_end"), "w.last_sale_ts", kpis.from_cents(F.col("w.revenue")).alias("revenue"))


class StoredKpis:
    """The tables of one run below ``root``; ``sources`` names the KPI tables to keep."""

    def __init__(self, root: str, sources: tuple[str, ...] = SOURCES):
        self.sources = sources
        self.lines = KeyedTable(os.path.join(root, "lines"), [*LINE_KEY, "day"], partition_by=["day"], distinct_keys=True)
        self.quarantine = KeyedTable(os.path.join(root, "quarantine"), LINE_KEY)
        self.store_panes = KeyedTable(os.path.join(root, "store_panes"), ["store_id", "pane_start"], distinct_keys=True)
        self.tables = {name: KeyedTable(os.path.join(root, name), keys, distinct_keys=True) for name, keys in _TABLE_KEYS.items()}

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """A KPI table as it stands."""
        rows = self.tables[source].read(spark)
        return rows.select(F.inline("rows")) if source == STORE else rows

    def sale_lines(self, spark: SparkSession) -> DataFrame:
        """The fact table: the latest line of every brand, ticket and item."""
        return tables.sale_lines_table(self.lines.read(spark))

    def write_batch(self, messages: DataFrame, dims: enrich.Dimensions, batch_id: int) -> None:
        """Enrich the messages of one micro-batch and bring all tables up to date."""
        spark = messages.sparkSession
        classified = enrich.without_used_texts(enrich.classify_messages(distinct_messages(messages), dims)).persist()
        try:
            items = enrich.classify_items(classified, dims)
            lines = enrich.lines_from_items(items).withColumn("day", _day(F.col("sale_ts")))
            self.lines.write_batch(lines, batch_id)
            self.quarantine.write_batch(enrich.rejected_from(classified, items), batch_id)
        finally:
            classified.unpersist()
        if self.sources:
            self._update(spark, batch_id)

    def _update(self, spark: SparkSession, batch_id: int) -> None:
        new = self.lines.batch(spark, batch_id)
        # One row for each hour of sales in the batch, at most one for every hour of the calendar.
        touched = [row[0] for row in new.select(F.unix_micros(hour_start(F.col("sale_ts")))).distinct().collect()]
        around = {k: sorted({hour + n * kpis.HOUR * MICROS for hour in touched for n in range(-k, k + 1)}) for k in range(3)}

        def in_hours(column, reach):
            return F.unix_micros(hour_start(F.col(column))).isin(around[reach])

        days = spark.createDataFrame([(hour,) for hour in around[2]], "us long").select(_day(F.timestamp_micros("us"))).distinct()
        near = F.col("day").isin([row[0] for row in days.collect()]) & in_hours("sale_ts", 2)
        stored = self.lines.read(spark, where=near, columns=_KPI_INPUT)
        if len(self.sources) > 1:
            stored = stored.persist()
        try:
            for source in self.sources:
                self.tables[source].write_batch(self._rows(spark, source, stored, new, in_hours, batch_id), batch_id)
        finally:
            stored.unpersist()

    def _rows(self, spark: SparkSession, source: str, stored: DataFrame, new: DataFrame, in_hours, batch_id: int) -> DataFrame:
        """The rows of a KPI table that a batch may have changed."""
        if source == BRAND:
            return tables.brand_sales_table(kpis.brand_sales_hourly(stored.where(in_hours("sale_ts", 0))))
        if source == COUNTRY:
            return tables.country_sales_table(kpis.country_sales_hourly(stored.where(in_hours("sale_ts", 0)), _EARLIEST))
        if source == PRODUCT:
            return tables.product_units_table(stored).where(in_hours("hour", 1))
        if source == COLOR:
            return tables.color_units_table(stored).where(in_hours("hour", 1))
        self.store_panes.write_batch(store_panes(stored.where(in_hours("sale_ts", 0))), batch_id)
        panes = self.store_panes.read(spark).join(new.select("store_id").distinct(), "store_id", "left_semi")
        rows = store_rows_from_panes(panes)
        return rows.groupBy("store_id").agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))


def start_stored_kpis(feed: DataFrame, load_dimensions: Callable[[], enrich.Dimensions], out: StoredKpis,
                      checkpoint: str, trigger: dict | None = None):
    """Start the stage; ``load_dimensions()`` is called for every batch, so edits need no restart."""
    return (feed.writeStream.foreachBatch(lambda batch, batch_id: out.write_batch(batch, load_dimensions(), batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


KPI_COLUMNS = ["source", "hour", "brand", "store_id", "section", "country", "store_region", "sales_zone", "model",
               "product_class", "color", "window_end", "last_sale_ts", "revenue", "units"]


def all_kpi_rows(spark: SparkSession, out: StoredKpis) -> DataFrame:
    """The rows of all KPI tables, under one set of columns."""
    both = None
    for source in out.sources:
        rows = out.read(spark, source).withColumn("source", F.lit(source))
        both = rows if both is None else both.unionByName(rows, allowMissingColumns=True)
    return both.select(*KPI_COLUMNS)
