"""KPIs, rankings, running counts, row keys and cells on a morning of made-up sales."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickflow.operators import cells, kpis, ranking, reports, running, tables
from tickflow.schemas import MONEY

D = Decimal
# Made up for the test. Stores: id -> (brand, section, country, region, zone).
STORES = {512: ("Cobre", "Nino", "PERU", "Sur", "America"), 88: ("Lino", "Mujer", "ITALIA", "Centro", "Europa"),
          913: ("Lino", "Mujer", "PERU", "Norte", "America")}
# Products: id -> (profit, color, size, name, model, class).
PRODUCTS = {"771": ("2.25", "Verde", "4", "GorroVerde", "Basico", "Gorro"), "905": ("5.00", "Gris", "6", "BotaGris", "Alto", "Bota"),
            "640": ("1.10", "Verde", "2", "BufandaVerde", "Basico", "Bufanda")}
# Tickets: (id, time, store, basket).
TICKETS = [(31, "09:14:05", 512, ["771:14.50", "905:30.00"]), (32, "09:14:19", 88, ["771:14.50"]),
           (35, "09:14:41", 512, ["640:7.25"]), (40, "10:02:00", 913, ["905:28.00", "771:14.50", "771:14.50"]),
           (41, "10:02:10", 88, ["640:7.25"])]


def _ts(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-04T{hms}")


def _hms(ts: dt.datetime) -> str:
    return ts.strftime("%H:%M:%S")


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for offset, (ticket, time, store, basket) in enumerate(TICKETS):
        for pos, item in enumerate(basket):
            product, price = item.split(":")
            profit, *attributes = PRODUCTS[product]
            rows.append((0, offset, _ts(time), ticket, pos, ticket * 10 + pos, _ts(time), "Vale", store, *STORES[store],
                         product, D(price), D(profit), *attributes))
    schema = ("topic_partition int, msg_offset bigint, arrival_ts timestamp, ticket_id bigint, item_pos int, "
              "line_id bigint, sale_ts timestamp, payment_method string, store_id bigint, brand string, "
              "section string, country string, store_region string, sales_zone string, product_id string, "
              f"price {MONEY.simpleString()}, profit {MONEY.simpleString()}, color string, size_label string, "
              "product_name string, model string, product_class string")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame(
        [(str(store), *attributes) for store, attributes in STORES.items()],
        "store_key string, brand string, section string, country string, store_region string, sales_zone string")


def test_total_sales_tumbling_20s(lines):
    got = {_hms(r["window_start"]): (r["revenue"], r["lines"]) for r in kpis.total_sales_tumbling(lines).collect()}
    assert got == {"09:14:00": (D("59.00"), 3), "09:14:40": (D("7.25"), 1), "10:02:00": (D("64.25"), 4)}


def test_hourly_kpis(lines):
    brand = {(r["window_start"].hour, r["brand"]): (r["revenue"], _hms(r["last_sale_ts"]))
             for r in kpis.brand_sales_hourly(lines).collect()}
    assert brand == {(9, "Cobre"): (D("51.75"), "09:14:41"), (9, "Lino"): (D("14.50"), "09:14:19"),
                     (10, "Lino"): (D("64.25"), "10:02:10")}
    country = {(r["last_sale_ts"].hour, r["country"]): (r["revenue"], r["sales_zone"])
               for r in kpis.country_sales_hourly(lines).collect()}
    assert country == {(9, "PERU"): (D("51.75"), "America"), (9, "ITALIA"): (D("14.50"), "Europa"),
                       (10, "PERU"): (D("57.00"), "America"), (10, "ITALIA"): (D("7.25"), "Europa")}
    zone = sorted((r["sales_zone"], r["revenue"]) for r in kpis.zone_sales_hourly(lines).collect())
    assert zone == [("America", D("51.75")), ("America", D("57.00")), ("Europa", D("7.25")), ("Europa", D("14.50"))]


def test_profit_by_brand_hourly(lines):
    got = {(r["window_start"].hour, r["brand"]): (r["revenue"], r["profit"], r["margin"])
           for r in reports.profit_by_brand_hourly(lines).collect()}
    assert got == {(9, "Cobre"): (D("51.75"), D("8.35"), pytest.approx(8.35 / 51.75)),
                   (9, "Lino"): (D("14.50"), D("2.25"), pytest.approx(2.25 / 14.5)),
                   (10, "Lino"): (D("64.25"), D("10.60"), pytest.approx(10.6 / 64.25))}


def test_sliding_kpis(lines, stores):
    """A store has one window per 30 seconds from its first sale until an hour after its last, gaps aside."""
    store = kpis.store_sales_sliding(lines, stores)
    windows = {r["store_id"]: (r["count"], r["most"]) for r in store.groupBy("store_id").agg(
        F.count("*").alias("count"), F.max("revenue").alias("most")).collect()}
    assert windows == {512: (121, D("51.75")), 88: (216, D("21.75")), 913: (120, D("57.00"))}
    bounds = store.agg(F.min("window_end"), F.max("window_end")).first()
    assert [_hms(b) for b in bounds] == ["09:14:30", "11:02:00"]
    color = kpis.color_units_sliding(lines).groupBy("color").agg(F.max("units")).collect()
    assert dict(map(tuple, color)) == {"Verde": 6, "Gris": 2}


@pytest.mark.parametrize("plan", ["expand", "range", "auto"])
def test_pane_plans_equal_direct_window(lines, plan):
    panes = kpis.sliding_kpi(lines, ["color"], [kpis.LAST_SALE, kpis.UNITS], plan=plan)
    w = F.window("sale_ts", "1 hour", "30 seconds")
    direct = lines.groupBy(w.alias("w"), "color").agg(F.max("sale_ts").alias("last_sale_ts"),
                                                      F.count(F.lit(1)).alias("units"))
    direct = direct.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "color",
                           "last_sale_ts", "units")
    assert panes.exceptAll(direct).count() == 0 and direct.exceptAll(panes).count() == 0


def test_window_boundaries(spark):
    rows = [(dt.datetime(2026, 3, 2, 12, 0, 0), D("1.00")), (dt.datetime(2026, 3, 2, 11, 59, 59), D("2.00"))]
    df = spark.createDataFrame(rows, f"sale_ts timestamp, price {MONEY.simpleString()}").withColumn(
        "brand", F.lit("B"))
    got = {r["window_start"].hour: r["revenue"] for r in kpis.brand_sales_hourly(df).collect()}
    assert got == {12: D("1.00"), 11: D("2.00")}


def test_running_counts(lines):
    rows = running.color_units_running(lines).collect()
    assert sorted((r["color"], r["units_so_far"]) for r in rows) == [
        ("Gris", 1), ("Gris", 2), *(("Verde", k) for k in range(1, 7))]
    rows = running.product_units_running(lines).collect()
    assert sorted(r["units_so_far"] for r in rows) == [1, 1, 1, 1, 1, 1, 2, 3]


def test_running_count_matches_plain_window_across_buckets(spark):
    rows = [(f"c{i % 3}", dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=17 * i), i) for i in range(400)]
    df = spark.createDataFrame(rows, "color string, sale_ts timestamp, seq int")
    ours = running.running_count(df, ["color"], ["sale_ts", "seq"], running.time_bucket(F.col("sale_ts"), 60))
    from pyspark.sql import Window
    plain = df.withColumn("units_so_far", F.count(F.lit(1)).over(
        Window.partitionBy("color").orderBy("sale_ts", "seq").rowsBetween(Window.unboundedPreceding, 0)))
    assert ours.exceptAll(plain.select(*ours.columns)).count() == 0


def test_running_counts_of_many_keys_are_merged_not_broadcast(lines):
    plan = running.product_units_running(lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_top_colors_ties_by_name(lines):
    def first_window(part):
        top = ranking.top_colors(kpis.color_units_sliding(part))
        rows = top.filter(F.col("window_end") == F.lit("2026-03-04 09:14:30").cast("timestamp")).orderBy("rank")
        return [r["color"] for r in rows.collect()]
    assert first_window(lines) == ["Verde", "Gris"]
    assert first_window(lines.filter("ticket_id = 31")) == ["Gris", "Verde"]


def test_top_stores(lines, stores):
    top = ranking.top_stores_per_brand(kpis.store_sales_sliding(lines, stores))
    rows = top.filter(F.col("window_end") == F.lit("2026-03-04 10:02:30").cast("timestamp")).filter("brand = 'Lino'")
    assert [r["store_id"] for r in rows.orderBy("rank").collect()] == [913, 88]


def test_row_keys_and_cells(lines):
    keys = cells.row_keys(lines).filter("item_pos = 0 and msg_offset = 0").first()
    assert (keys["fact_key"], keys["store_key"], keys["brand_key"], keys["country_key"], keys["product_key"],
            keys["color_key"]) == ("Cobre310", "Cobre512", "2026/03/04 09 Cobre", "2026/03/04 09 AmericaPERU",
                                   "2026/03/04 09 CobreBasicoGorro", "2026/03/04 09 Verde")
    exported = cells.to_cells(tables.sale_lines_table(lines))
    assert exported.count() == 8 * 17
    value = {r["qualifier"]: r["value"] for r in exported.filter("row_key = 'Cobre311'").collect()}
    assert (value["BENEFICIO"], value["FECHA"]) == ("5.00", "2026/03/04 09:14:05")


def test_stored_store_table_shows_last_pane(lines, stores):
    table = {r["store_id"]: (r["revenue"], _hms(r["window_end"])) for r in tables.store_sales_table(lines, stores).collect()}
    assert table == {512: (D("7.25"), "10:14:30"), 88: (D("7.25"), "11:02:00"), 913: (D("57.00"), "11:02:00")}
    early = {r["store_id"]: r["revenue"]
             for r in tables.store_sales_table(lines, stores, as_of="2026-03-04 09:15:00").collect()}
    assert early == {512: D("51.75"), 88: D("14.50")}


def test_sliding_plans_agree_on_dense_and_sparse_keys(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    # A dense key with a sale every 7 s for three hours, and a sparse key with a few sales.
    rows = [("dense", base + dt.timedelta(seconds=7 * i), D("1.25"), dt.datetime(2026, 3, 2), 0, i, 0)
            for i in range(1500)]
    rows += [("sparse", base + dt.timedelta(minutes=50 * i), D("2.00"), dt.datetime(2026, 3, 2), 1, i, 0)
             for i in range(4)]
    df = spark.createDataFrame(rows, f"color string, sale_ts timestamp, price {MONEY.simpleString()}, "
                                     "arrival_ts timestamp, topic_partition int, msg_offset bigint, item_pos int")
    measures = [kpis.LAST_SALE, kpis.UNITS, kpis.REVENUE, kpis.LAST_ARRIVED_SALE]
    expand = kpis.sliding_kpi(df, ["color"], measures[:3], plan="expand")
    ranged = kpis.sliding_kpi(df, ["color"], measures[:3], plan="range")
    assert expand.exceptAll(ranged).count() == 0 and ranged.exceptAll(expand).count() == 0
    assert kpis.choose_window_plan(kpis.pane_aggregate(df.filter(F.col("color") == "dense"), ["color"],
                                                       measures[:3]), ["color"], 120, 30) == "range"
    by_arrival = [kpis.sliding_kpi(df, ["color"], [measures[3]], time_col="sale_ts", plan=p) for p in ("expand", "range")]
    assert by_arrival[0].exceptAll(by_arrival[1]).count() == 0


def test_windows_of_sparse_keys_are_combined_only_where_they_change(spark):
    sale = dt.datetime(2026, 3, 2, 10, 0, 0)
    panes = kpis.pane_aggregate(spark.createDataFrame([("Gris", sale)], "color string, sale_ts timestamp"), ["color"], [kpis.UNITS])
    assert kpis.choose_window_plan(panes, ["color"], 120, 30) == "range"
    assert kpis.windows_from_pane_table(panes, ["color"], [kpis.UNITS]).count() == 120


def test_window_totals_follow_panes_that_enter_and_leave(spark):
    """Made-up sales in every pane for three hours; the work per pane must not grow with the panes of an hour."""
    sales = spark.range(2000).select(
        F.lit("dense").alias("color"), F.timestamp_seconds(F.lit(1772442000) + F.col("id") * 6).alias("sale_ts"),
        F.timestamp_seconds(F.lit(1772452000) - F.col("id")).alias("arrival_ts"), F.lit(0).alias("topic_partition"),
        F.col("id").alias("msg_offset"), F.lit(0).alias("item_pos"), F.when(F.col("id") % 700 < 620, F.lit(D("1.25"))).cast(MONEY).alias("price"),
        (F.col("id") % 7 / 3).alias("weight"))
    measures = [kpis.LAST_SALE, kpis.REVENUE, kpis.UNITS, kpis.Measure("weight", "sum", "weight"),
                kpis.Measure("arrived", "max", "arrival_ts"), kpis.Measure("by_arrival", "max_by", "sale_ts", kpis.LAST_ARRIVED_SALE.order)]
    expand, ranged = (kpis.sliding_kpi(sales, ["color"], measures, plan=p) for p in ("expand", "range"))
    assert expand.exceptAll(ranged).isEmpty() and ranged.exceptAll(expand).isEmpty()
    plan = kpis.sliding_kpi(sales, ["color"], measures[:3])._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]*),", plan)) == {"unboundedpreceding$()"}
