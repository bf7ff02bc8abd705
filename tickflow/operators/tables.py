"""Keyed result tables where the last write per key wins.

The stored KPI tables are what a sink that overwrites one row per key holds
after a stream of windows has been written in ``window_end`` order. They are
computed here directly in batch, as of a time ``as_of`` (a multiple of the
30 s slide) or after every window has closed (``as_of=None``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timefmt import MICROS, hour_start, shift_seconds
from tickflow.operators import kpis


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` (the last write).

    An aggregate rather than a window: partial aggregation keeps one candidate
    per key and input partition before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


SALE_LINES_TABLE_COLUMNS = [
    "brand", "ticket_id", "item_pos", "line_id", "arrival_ts", "sale_ts", "payment_method", "store_id",
    "section", "country", "store_region", "sales_zone", "product_id", "price", "profit", "color",
    "size_label", "product_name", "model", "product_class",
]


def sale_lines_table(lines: DataFrame, columns: Sequence[str] = SALE_LINES_TABLE_COLUMNS) -> DataFrame:
    """The fact table keyed by (brand, ticket_id, item_pos); a resent ticket overwrites its lines.

    The line from the latest-arriving message wins, ties to the larger feed position.
    Only ``columns`` and what decides between lines are sorted and shuffled.
    """
    keys, order = ["brand", "ticket_id", "item_pos"], ["arrival_ts", "topic_partition", "msg_offset"]
    needed = lines.select(*dict.fromkeys([*keys, *order, *columns]))
    return latest_per_key(needed, keys, order).select(*columns)


def _as_of_col(as_of) -> Column | None:
    return None if as_of is None else F.lit(as_of).cast("timestamp")


def store_sales_table(lines: DataFrame, stores: DataFrame, as_of=None) -> DataFrame:
    """Per-store revenue as the sliding windows leave it, keyed by (brand, store_id)."""
    cutoff = _as_of_col(as_of)
    src = lines if cutoff is None else lines.filter(F.col("sale_ts") < cutoff)
    return store_table_from_panes(kpis.pane_aggregate(src, ["store_id"], STORE_PANE_MEASURES), stores, as_of)


STORE_PANE_MEASURES = [kpis.LAST_SALE, kpis.REVENUE]
UNIT_PANE_MEASURES = [kpis.LAST_SALE, kpis.UNITS]


def store_table_from_panes(panes: DataFrame, stores: DataFrame, as_of=None) -> DataFrame:
    """The stored store table from per-store 30-second pane sums (``STORE_PANE_MEASURES``).

    A store's row holds its latest-ending window with ``window_end <= as_of``.
    That window ends at ``E = min(as_of, last_pane + 1 h)``, where ``last_pane``
    is the store's last pane before ``as_of``, so the row is the sum of the
    store's panes in ``[E - 1 h, E)``: one window function per store over its
    panes (at most one per slide of the period), without expanding windows.
    """
    cutoff = _as_of_col(as_of)
    if cutoff is not None:
        panes = panes.filter(F.col("pane_start") < cutoff)
    last_pane = F.max("pane_start").over(Window.partitionBy("store_id"))
    end = shift_seconds(last_pane, kpis.HOUR)
    if cutoff is not None:
        end = F.least(end, cutoff)
    with_end = panes.withColumn("window_end", end)
    in_window = with_end.filter(F.col("pane_start") >= shift_seconds(F.col("window_end"), -kpis.HOUR))
    agg = in_window.groupBy("store_id", "window_end").agg(
        F.max("last_sale_ts").alias("last_sale_ts"), kpis.from_cents(F.sum("revenue")).alias("revenue"))
    attrs = kpis.store_attributes(stores)
    out = agg.join(attrs, F.col("store_id").cast("string") == F.col("store_key"), "left")
    return out.select("brand", "store_id", "section", "country", "store_region", "sales_zone", "window_end",
                      "last_sale_ts", "revenue")


def units_table_from_panes(panes: DataFrame, keys: list[str], as_of=None) -> DataFrame:
    """Units per (hour of last sale, ``keys``) as sliding windows leave them, from 30-second pane counts.

    The latest-ending window whose last sale falls into an hour is the last one
    that ends with the hour's last pane: it ends one hour after that pane starts,
    or where the key's next pane starts, or at ``as_of``. So no window is built:
    the panes of the hour before the next pane are summed by a range frame, and
    otherwise the pane stands alone. A key's partition holds its panes, at most
    one per slide.
    """
    cutoff = _as_of_col(as_of)
    if cutoff is not None:
        panes = panes.filter(F.col("pane_start") < cutoff)
    start, hour_us = F.unix_micros("pane_start"), kpis.HOUR * MICROS
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("_start")
    panes = panes.withColumn("_start", start).withColumn("_before", F.sum("units").over(in_order.rangeBetween(-hour_us, -1)))
    panes = panes.withColumn("_next", F.lead("_start").over(in_order)).withColumn("_with", F.lead("_before").over(in_order))
    end, units = F.least("_next", F.col("_start") + hour_us), F.when(F.col("_next") - F.col("_start") < hour_us, F.col("_with"))
    if cutoff is not None:
        last_hour = F.sum(F.when(F.col("_start") >= F.unix_micros(cutoff) - hour_us, F.col("units"))).over(by_key)
        units = F.when(F.col("_next").isNull() & (end > F.unix_micros(cutoff)), last_hour).otherwise(units)
        end = F.least(end, F.unix_micros(cutoff))
    window = F.struct(F.timestamp_micros(end).alias("window_end"), "last_sale_ts", F.coalesce(units, F.col("units")).alias("units"))
    # A pane is the last of its hour if the key's next one starts in a later hour.
    last_of_hour = F.col("_next").isNull() | (F.floor(F.col("_next") / F.lit(hour_us)) > F.floor(F.col("_start") / F.lit(hour_us)))
    latest = panes.select(hour_start(F.col("pane_start")).alias("hour"), *keys, window.alias("w"), last_of_hour.alias("_last")).where("_last")
    return latest.select("hour", *keys, "w.window_end", "w.last_sale_ts", F.col("w.units").cast("bigint").alias("units"))


PRODUCT_KEYS = ["brand", "product_class", "model"]


def product_units_table(lines: DataFrame, as_of=None) -> DataFrame:
    """Units per (hour of last sale, brand, model, product_class) as sliding windows leave them."""
    return product_table_from_panes(kpis.pane_aggregate(lines, PRODUCT_KEYS, UNIT_PANE_MEASURES), as_of)


def product_table_from_panes(panes: DataFrame, as_of=None) -> DataFrame:
    """The stored product-group table from 30-second pane counts (``UNIT_PANE_MEASURES``)."""
    return units_table_from_panes(panes, PRODUCT_KEYS, as_of).select(
        "hour", "brand", "model", "product_class", "window_end", "last_sale_ts", "units")


def color_units_table(lines: DataFrame, as_of=None) -> DataFrame:
    """Units per (hour of last sale, color) as sliding windows leave them."""
    return color_table_from_panes(kpis.pane_aggregate(lines, ["color"], UNIT_PANE_MEASURES), as_of)


def color_table_from_panes(panes: DataFrame, as_of=None) -> DataFrame:
    """The stored color table from 30-second pane counts (``UNIT_PANE_MEASURES``)."""
    return units_table_from_panes(panes, ["color"], as_of)


def brand_sales_table(brand_hourly: DataFrame) -> DataFrame:
    """Hourly brand revenue keyed by (hour, brand)."""
    return brand_hourly.select(F.col("window_start").alias("hour"), "brand", "last_sale_ts", "revenue")


def country_sales_table(country_hourly: DataFrame) -> DataFrame:
    """Hourly country revenue keyed by (hour, country), with the zone."""
    return country_hourly.select(F.col("window_start").alias("hour"), "sales_zone", "country", "last_sale_ts",
                                 "revenue")
