"""Streaming jobs over a feed replayed as several files in arrival order, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_folders import folder
from tickflow.operators import enrich, kpis
from tickflow.plans.catalog import Catalog
from tickflow.schemas import FEED_SCHEMA, LOOKUP_HASH_SCHEMA
from tickflow.sources.feed import read_feed_stream
from tickflow.streaming import jobs, resends
from tickflow.streaming.sinks import KeyedTable, upsert_by_key

SLICES = 4


@pytest.fixture(scope="module")
def replay(spark):
    """The sf0.001 feed cut into files by arrival time, written oldest first."""
    cat = Catalog(spark, folder("sf0.001"))
    feed = cat.feed()
    quantiles = [i / SLICES for i in range(1, SLICES)]
    bounds = feed.select(F.unix_micros("arrival_ts").alias("u")).approxQuantile("u", quantiles, 0.0)
    root = tempfile.mkdtemp(prefix="tickflow-replay-")
    edges = [None, *bounds, None]
    parts = []
    for i in range(SLICES):
        u = F.unix_micros("arrival_ts")
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (u > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            cond = cond & (u <= F.lit(int(edges[i + 1])))
        path = os.path.join(root, f"slice{i}")
        feed.filter(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return cat, parts


def _stage(parts, upto):
    """A folder holding the first ``upto`` slices as files, in arrival order."""
    target = tempfile.mkdtemp(prefix="tickflow-stage-")
    for i, part in enumerate(parts[:upto]):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(target, f"{i:03d}-{name}"))
    return target


def _add(parts, target, start, upto):
    for i, part in enumerate(parts[start:upto], start=start):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(target, f"{i:03d}-{name}"))


def test_arrival_time_stream_equals_batch_after_restart(spark, replay):
    cat, parts = replay
    dims = cat.dimensions()
    source = _stage(parts, 2)
    work = tempfile.mkdtemp(prefix="tickflow-job-")
    table = KeyedTable(os.path.join(work, "brand"), ["window_start", "brand"])

    def run():
        lines = jobs.line_stream(read_feed_stream(spark, source, max_files_per_trigger=1), dims)
        result = jobs.tumbling_stream(lines, ["brand"], time_col="arrival_ts")
        jobs.await_all(upsert_by_key(result, table, os.path.join(work, "ck")))

    run()
    _add(parts, source, 2, SLICES)
    run()  # restart on the same checkpoint: only the new files are read
    batch = kpis.brand_sales_hourly(enrich.enrich_sale_lines(cat.messages(), dims), time_col="arrival_ts")
    streamed = table.read(spark)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_sale_time_watermark_bounds(spark, replay):
    cat, parts = replay
    dims = cat.dimensions()
    source = _stage(parts, SLICES)
    work = tempfile.mkdtemp(prefix="tickflow-job-")
    table = KeyedTable(os.path.join(work, "brand"), ["window_start", "brand"])
    lines = jobs.sale_time_line_stream(read_feed_stream(spark, source, max_files_per_trigger=1), dims)
    query = upsert_by_key(jobs.tumbling_stream(lines, ["brand"]), table, os.path.join(work, "ck"))
    jobs.await_all(query)
    streamed = {(r["window_start"], r["brand"]): r["revenue"] for r in table.read(spark).collect()}
    all_lines = enrich.enrich_sale_lines(cat.messages(), dims).toPandas()
    batch = all_lines.assign(window_start=all_lines["sale_ts"].dt.floor("h"))
    # A line surely counts when its sale time is within 10 minutes of the latest sale time
    # among lines of messages that arrived strictly earlier.
    order = batch.sort_values("arrival_ts")
    latest_before = {}
    running_max = None
    for ts, group in order.groupby("arrival_ts", sort=True):
        for idx in group.index:
            latest_before[idx] = running_max
        top = group["sale_ts"].max()
        running_max = top if running_max is None else max(running_max, top)
    batch["sure"] = [m is None or s >= m - pd.Timedelta(minutes=10)
                     for s, m in zip(batch["sale_ts"], [latest_before[i] for i in batch.index])]
    for (ws, brand), group in batch.groupby(["window_start", "brand"]):
        total = group["price"].sum()
        sure = group.loc[group["sure"], "price"].sum()
        got = streamed.get((ws.to_pydatetime(), brand))
        if group["sure"].any():
            assert got is not None and sure <= got <= total
        elif got is not None:
            assert got <= total


def test_resent_tickets_processed_once(spark, replay):
    cat, parts = replay
    dims = cat.dimensions()
    source = _stage(parts, SLICES)
    work = tempfile.mkdtemp(prefix="tickflow-job-")
    table = KeyedTable(os.path.join(work, "lines"), ["topic_partition", "msg_offset", "item_pos"])
    lines = jobs.deduplicated_line_stream(read_feed_stream(spark, source, max_files_per_trigger=1), dims)
    jobs.await_all(upsert_by_key(lines, table, os.path.join(work, "ck"), output_mode="append"))
    got = table.read(spark)
    # Every ticket appears from one message only, and it is the earliest-arriving one.
    per_ticket = got.groupBy("ticket_id").agg(F.countDistinct("topic_partition", "msg_offset").alias("m"))
    assert per_ticket.filter(F.col("m") > 1).count() == 0
    all_lines = enrich.enrich_sale_lines(cat.messages(), dims)
    first = (all_lines.groupBy("ticket_id")
             .agg(F.min_by(F.struct("topic_partition", "msg_offset"),
                           F.struct("arrival_ts", "topic_partition", "msg_offset")).alias("f"))
             .select("ticket_id", "f.topic_partition", "f.msg_offset"))
    kept = got.select("ticket_id", "topic_partition", "msg_offset").distinct()
    assert kept.exceptAll(first).count() == 0 and first.exceptAll(kept).count() == 0


def test_tickets_of_one_group_are_remembered_apart():
    """Made-up messages: ticket 1 is resent at once and in the next batch, ticket 2 after both have been forgotten."""
    class State:
        exists = hasTimedOut = False
        watermark = 0

        def getCurrentWatermarkMs(self):
            return self.watermark

        def update(self, value):
            self.get, self.exists = value, True

        def setTimeoutTimestamp(self, ms):
            assert ms > self.watermark
            self.timeout = ms

        def remove(self):
            self.exists = False

    def first(*messages):
        rows = pd.DataFrame(messages, columns=["ticket_id", "msg_offset", "arrival_ts"])
        rows["arrival_ts"] = pd.to_datetime(rows["arrival_ts"], unit="s")
        rows = rows.reindex(columns=resends.MESSAGE_SCHEMA.names).assign(topic_partition=0)
        out = resends.first_message_per_ticket((7,), iter([rows.iloc[:1], rows.iloc[1:]]), state)
        return [(t, o) for part in out for t, o in zip(part["ticket_id"], part["msg_offset"])]

    state = State()
    assert sorted(first((1, 11, 1060), (1, 10, 1000), (2, 12, 1100))) == [(1, 10), (2, 12)]
    assert state.timeout == 1_600_000
    assert first((1, 13, 1200), (3, 14, 1300)) == [(3, 14)]
    state.watermark, state.hasTimedOut = 1_750_000, True
    assert list(resends.first_message_per_ticket((7,), iter([]), state)) == []
    state.hasTimedOut = False
    assert first((2, 15, 1800), (3, 16, 1800)) == [(2, 15)]


def test_application_tables_equal_batch(spark, tmp_path):
    from tickflow.plans import queries as q
    from tickflow.plans import stream_queries
    from tickflow.streaming import stored_kpis

    path = folder("sf0.001")
    brand = stream_queries.ticket_control_job(spark, path, str(tmp_path))
    out = stored_kpis.StoredKpis(str(tmp_path / "tables"))
    pairs = [
        (brand, q.brand_sales_table(spark, path)),
        (out.read(spark, stored_kpis.STORE), q.store_sales_table(spark, path)),
        (out.read(spark, stored_kpis.PRODUCT), q.product_units_table(spark, path)),
        (out.read(spark, stored_kpis.COLOR), q.color_units_table(spark, path)),
        (out.read(spark, stored_kpis.COUNTRY), q.country_sales_table(spark, path)),
        (out.sale_lines(spark), q.sale_lines_table(spark, path)),
        (out.quarantine.read(spark), q.rejected_records(spark, path)),
    ]
    for streamed, batch in pairs:
        streamed = streamed.select(*batch.columns)
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_closed_windows_are_emitted_once_though_a_partition_lags(spark):
    """The feed in four files, with one partition three hours (half its length) behind; the job restarts after two files."""
    from tickflow.operators import ranking
    from tickflow.streaming.closed_windows import ClosedWindows, start_closed_windows

    cat = Catalog(spark, folder("sf0.001"))
    dims = cat.dimensions()
    begin = dt.datetime(2026, 3, 4, 6, tzinfo=dt.timezone.utc)
    feed = cat.feed().where(F.col("arrival_ts").between(begin, begin + dt.timedelta(hours=6)))
    partitions = {row[0] for row in feed.select("topic_partition").distinct().collect()}
    read_at = F.unix_seconds("arrival_ts") - int(begin.timestamp()) + F.when(F.col("topic_partition") == min(partitions), 10800).otherwise(0)
    source, work = tempfile.mkdtemp(prefix="tickflow-feed-"), tempfile.mkdtemp(prefix="tickflow-job-")
    out = ClosedWindows(work + "/colors", ["color"], [kpis.UNITS], ranking.top_colors, ["window_start", "rank"], partitions)

    for part in range(4):
        feed.where(F.floor(read_at / 8200) == part).coalesce(1).write.mode("append").parquet(source)
        if part % 2:
            jobs.await_all(start_closed_windows(read_feed_stream(spark, source, max_files_per_trigger=1), lambda: dims, out, work + "/ck"))
    expected = ranking.top_colors(kpis.sliding_kpi(enrich.enrich_sale_lines(feed.distinct(), dims), ["color"], [kpis.UNITS], time_col="arrival_ts"))
    emitted = spark.read.parquet(out.closed.batches)
    assert emitted.select("batch").distinct().count() > 1
    assert emitted.groupBy("window_start").agg(F.countDistinct("batch").alias("n")).where("n > 1").isEmpty()
    streamed = emitted.select(expected.columns).unionByName(out.still_open(spark))
    assert streamed.exceptAll(expected).isEmpty() and expected.exceptAll(streamed).isEmpty()


def test_lagging_partition_and_rejected_future_ticket_lose_nothing(spark):
    """Made-up messages in four files: the second comes from a partition hours behind, the third is of an unknown store."""
    hash_rows = [("88", f, v) for f, v in zip("cadena sexo pais region zona".split(), "Lino Mujer ITALIA Centro Europa".split())]
    hash_rows += [("771", f, v) for f, v in zip("ben color talla nombre modelo clase".split(),
                                                "2.25 Verde 4 GorroVerde Basico Gorro".split())]
    dims = enrich.Dimensions.from_hash(spark.createDataFrame(hash_rows, LOOKUP_HASH_SCHEMA))
    noon = dt.datetime(2026, 3, 4, 12, 0, 0)
    hours = dt.timedelta(hours=1)
    source, work = tempfile.mkdtemp(prefix="tickflow-feed-"), tempfile.mkdtemp(prefix="tickflow-job-")

    def deliver(partition, offset, arrival, sale, store=88):
        text = (f'{{"id_Transaccion":{offset},"id_Tienda":{store},"fecha":{int(sale.replace(tzinfo=dt.timezone.utc).timestamp())},'
                '"metodoPago":"Vale","Prendas":["771:10.00"]}')
        rows = spark.createDataFrame([(partition, offset, str(store), arrival, text)], FEED_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(source)

    facts = KeyedTable(os.path.join(work, "facts"), ["topic_partition", "msg_offset", "item_pos"])
    rejects = KeyedTable(os.path.join(work, "rejects"), ["topic_partition", "msg_offset", "item_pos"])
    brand = KeyedTable(os.path.join(work, "brand"), ["window_start", "brand"])
    arrival = KeyedTable(os.path.join(work, "arrival"), ["window_start", "brand"])

    def resume():
        feed = read_feed_stream(spark, source, max_files_per_trigger=1)
        jobs.await_all(jobs.start_enrichment(feed, lambda: dims, facts, rejects, os.path.join(work, "ck-facts")))
        lines = jobs.sale_time_line_stream(feed, dims)
        jobs.await_all(upsert_by_key(jobs.tumbling_stream(lines, ["brand"]), brand, os.path.join(work, "ck-brand")))
        by_arrival = jobs.tumbling_stream(jobs.line_stream(feed, dims), ["brand"], time_col="arrival_ts")
        jobs.await_all(upsert_by_key(by_arrival, arrival, os.path.join(work, "ck-arrival")))

    for message in [(0, 1, noon, noon), (1, 1, noon - 3 * hours, noon), (0, 2, noon, noon + 24 * hours, 5555),
                    (0, 3, noon, noon), (0, 3, noon, noon)]:
        deliver(*message)
        resume()
    assert {(r["topic_partition"], r["msg_offset"]) for r in facts.read(spark).collect()} == {(0, 1), (1, 1), (0, 3)}
    assert [(r["msg_offset"], r["reason"]) for r in rejects.read(spark).collect()] == [(2, "unknown_store")]
    assert [(r["window_start"], str(r["revenue"])) for r in brand.read(spark).collect()] == [(noon, "30.00")]
    assert {r["window_start"]: str(r["revenue"]) for r in arrival.read(spark).collect()} == {
        noon - 3 * hours: "10.00", noon: "20.00"}
