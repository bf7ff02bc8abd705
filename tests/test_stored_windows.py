"""Windows of a stream worked out from its stored lines, over made-up messages in one file each."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickflow.operators import enrich, kpis
from tickflow.schemas import FEED_SCHEMA, LOOKUP_HASH_SCHEMA
from tickflow.sources.feed import read_feed_stream
from tickflow.streaming import jobs
from tickflow.streaming.stored_windows import StoredWindows, start_stored_windows

NOON = dt.datetime(2026, 3, 4, 12)
STORE = dict(cadena="Lino", sexo="Mujer", pais="ITALIA", region="Centro", zona="Europa")
PRODUCT = dict(ben="2.25", color="Verde", talla="4", nombre="GorroVerde", modelo="Basico", clase="Gorro")


def _stream(spark, root, out, messages):
    """Deliver each message (offset, minutes after noon of arrival and of sale, store) and go on with the stream."""
    hash_rows = [("88", f, v) for f, v in STORE.items()] + [("771", f, v) for f, v in PRODUCT.items()]
    dims = enrich.Dimensions.from_hash(spark.createDataFrame(hash_rows, LOOKUP_HASH_SCHEMA))
    source = os.path.join(root, "feed")
    for offset, arrival, sale, store in messages:
        at = int((NOON + dt.timedelta(minutes=sale)).replace(tzinfo=dt.timezone.utc).timestamp())
        text = f'{{"id_Transaccion":{offset},"id_Tienda":{store},"fecha":{at},"metodoPago":"Vale","Prendas":["771:10.00"]}}'
        spark.createDataFrame([(0, offset, "88", NOON + dt.timedelta(minutes=arrival), text)], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        feed = read_feed_stream(spark, source, max_files_per_trigger=1)
        query = start_stored_windows(feed, lambda: dims, out, os.path.join(root, "checkpoint"))
        jobs.await_all(query)
        assert not (query.lastProgress or {}).get("stateOperators")


def _revenue(rows):
    return {int((r["window_start"] - NOON).total_seconds() // 3600): str(r["revenue"]) for r in rows.collect()}


def test_windows_close_once_and_late_lines_are_dropped(spark, tmp_path):
    """The unknown store's ticket, dated a day ahead, closes nothing; the sale at 12:05 comes after its hour has closed."""
    out = StoredWindows(str(tmp_path / "tables"), kpis.brand_sales_hourly, ["window_start", "brand"], ["brand", "price"], kpis.HOUR,
                        lateness_seconds=600, once=True)
    _stream(spark, str(tmp_path), out, [(1, 0, 0, 88), (2, 1, 1440, 5555), (3, 65, 65, 88), (4, 66, 58, 88), (1, 67, 0, 88), (5, 75, 75, 88), (6, 76, 5, 88)])
    assert _revenue(out.windows.read(spark)) == {0: "20.00"}
    assert _revenue(out.still_open(spark)) == {1: "20.00"}


def test_redelivered_messages_count_once_however_late(spark, tmp_path):
    panes = StoredWindows(str(tmp_path / "tables"), lambda lines: kpis.pane_aggregate(lines, ["store_id"], [kpis.LAST_ARRIVED_SALE, kpis.REVENUE], time_col="arrival_ts"),
                          ["store_id", "pane_start"], ["store_id", "sale_ts", "price"], kpis.SLIDE, time_col="arrival_ts")
    _stream(spark, str(tmp_path), panes, [(1, 0, 0, 88), (2, 0, -9, 88), (3, 300, 300, 88), (1, 0, 0, 88)])
    rows = panes.windows.read(spark).orderBy("pane_start").select(F.unix_micros("pane_start"), "revenue", "last_sale_ts").collect()
    assert [(r["revenue"], r["last_sale_ts"]) for r in rows] == [(2000, NOON - dt.timedelta(minutes=9)), (1000, NOON + dt.timedelta(minutes=300))]
