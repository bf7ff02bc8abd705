"""Recovered items and their stored tables, settlements, forecasts and spellings, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from table_folders import folder
from tickflow.operators import enrich, forecast, recovery, spellings
from tickflow.plans import queries
from tickflow.schemas import FEED_SCHEMA, LINE_KEY, LOOKUP_HASH_SCHEMA, LOOKUP_UPDATES_SCHEMA
from tickflow.streaming.recovery_store import RecoverableLines

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
STORE = {"cadena": "b", "sexo": "s", "pais": "c", "region": "r", "zona": "z"}
PRODUCT = {"ben": "1.50", "color": "red", "talla": "M", "nombre": "n", "modelo": "m", "clase": "k"}


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def _message(offset, minutes, ticket, store, items):
    """A made-up ticket."""
    value = {"id_Transaccion": ticket, "id_Tienda": store, "fecha": int(START.timestamp()), "metodoPago": "card", "Prendas": items}
    return 0, offset, None, _at(minutes), json.dumps(value)


@pytest.fixture(scope="module")
def tables(spark):
    """Store 1 is known from minute 10; product 9001 lacks its color from the start until minute 20, and between 30 and 40."""
    known = [("2", f, v) for f, v in STORE.items()] + [("9000", f, v) for f, v in PRODUCT.items()]
    known += [("9001", f, v) for f, v in PRODUCT.items() if f != "color"]
    edits = [(n, _at(10), "1", f, v) for n, (f, v) in enumerate(STORE.items())]
    edits += [(10, _at(20), "9001", "color", "blue"), (11, _at(30), "9001", "color", None), (12, _at(40), "9001", "color", "green")]
    feed = [_message(0, 0, 100, 1, ["9000:5.00", "9001:7.00", "9000:", "9999:1.00"]),  # nothing usable yet, one item never
            _message(1, 25, 100, 1, ["9000:5.00", "9001:7.00"]),                       # the same ticket again, usable now
            _message(2, 35, 101, 2, ["9001:2.00"])]
    live = enrich.Dimensions.from_hash_with_edits(spark.createDataFrame(known, LOOKUP_HASH_SCHEMA),
                                                  spark.createDataFrame(edits, LOOKUP_UPDATES_SCHEMA))
    return spark.createDataFrame(feed, FEED_SCHEMA), live


def test_items_recover_at_the_first_edit_that_makes_them_usable(tables):
    messages, live = tables
    found = recovery.recovered_lines(recovery.items_at_arrival(messages, live), live).collect()
    assert sorted((r["msg_offset"], r["item_pos"], r["reason"], r["recovered_ts"].astimezone(dt.timezone.utc), r["color"]) for r in found) == [
        (0, 0, "unknown_store", _at(10), "red"), (0, 1, "unknown_store", _at(20), "blue"), (2, 0, "incomplete_dimension", _at(40), "green")]


def test_recovered_items_move_from_the_quarantine_to_the_fact_table_once(spark, tables, tmp_path):
    messages, live = tables
    out = RecoverableLines(str(tmp_path))
    classified = enrich.classify_messages(messages, live)
    items = enrich.classify_items(classified, live)
    out.lines.write_batch(enrich.lines_from_items(items), 0)
    out.quarantine.write_batch(enrich.rejected_from(classified, items), 0)
    first = sorted(out.recover(messages, live).collect())
    assert out.lines.read(spark).count() == 5 and len(first) == 3
    left = sorted((r["msg_offset"], r["item_pos"], r["reason"], r["payload"]) for r in out.rejects(spark).collect())
    assert left == [(0, 2, "bad_item", "9000:"), (0, 3, "unknown_store", "9999:1.00")]
    before = spark.read.parquet(out.lines.batches).count()
    assert sorted(out.recover(messages, live).collect()) == first
    assert spark.read.parquet(out.lines.batches).count() == before


def test_a_resent_ticket_is_settled_once(tables):
    messages, live = tables
    items = recovery.items_at_arrival(messages, live)
    rows = recovery.daily_settlement(recovery.lines_at_arrival(items), recovery.recovered_lines(items, live)).collect()
    assert {r["store_id"]: tuple(map(float, r[2:])) for r in rows} == {1: (2, 12, 12, 12, 12), 2: (1, 0, 2, 0, 2)}


def test_settling_keeps_texts_of_refused_items_only(tables):
    messages, live = tables
    items = recovery.items_at_arrival(messages, live)
    few = recovery.items_to_settle(items)
    assert "product_name" not in few.columns
    assert {(r["reason"] is None, r["token"] is None) for r in few.collect()} == {(True, True), (False, False)}
    rows, same = (recovery.daily_settlement(recovery.lines_at_arrival(i), recovery.recovered_lines(i, live)).collect() for i in (items, few))
    assert sorted(rows) == sorted(same)


def _sales(spark, rows):
    return spark.createDataFrame([("b", "k", model, _at(60 * 24 * sold), _at(60 * 24 * sent)) for model, sold, sent in rows],
                                 "brand string, product_class string, model string, sale_ts timestamp, arrival_ts timestamp")


def test_forecasts_use_only_what_had_arrived(spark):
    early = [("m", 0, 0)] * 4 + [("m", 1, 1)] * 2 + [("x", 1, 1)]
    rows = {(str(r["day"]), r["model"]): (r["units"], r["forecast"]) for r in forecast.demand_forecast(_sales(spark, early)).collect()}
    assert rows[("2026-03-03", "m")] == (2, pytest.approx(4.0))
    assert ("2026-03-03", "x") not in rows and ("2026-03-02", "m") not in rows
    near, far = 0.5 ** (1 / 7), 0.5 ** (2 / 7)
    assert rows[("2026-03-04", "m")] == (None, pytest.approx((2 * near + 4 * far) / (near + far)))
    late = early + [("m", 0, 1)] * 9
    again = {(str(r["day"]), r["model"]): r["forecast"] for r in forecast.demand_forecast(_sales(spark, late)).collect()}
    assert again[("2026-03-03", "m")] == pytest.approx(4.0) and again[("2026-03-04", "m")] > rows[("2026-03-04", "m")][1]
    assert forecast.demand_forecast(_sales(spark, early).limit(0)).count() == 0


def test_forecasts_beat_the_units_of_the_day_before(spark):
    rows = queries.demand_forecast(spark, folder("sf0.01")).toPandas().sort_values("day")
    assert (rows["forecast"] >= 0).all()
    sold = rows.dropna(subset="units")
    before = rows.groupby(forecast.GROUP)["units"].shift().fillna(0).loc[sold.index]
    assert (sold["forecast"] - sold["units"]).abs().sum() < (before - sold["units"]).abs().sum()


def test_a_conformed_hash_has_no_odd_spellings(spark):
    rows = [("1", "cadena", "Acme"), ("2", "cadena", "Acme"), ("3", "cadena", "ACME "), ("4", "cadena", " acme"), ("5", "cadena", "Acmé"),
            ("6", "pais", "acme"), ("7", "nombre", "A"), ("8", "nombre", "a"), ("3", "cadena", "ACME "), ("9", "color", "b"), ("10", "color", "B")]
    hash_rows = spark.createDataFrame(rows, LOOKUP_HASH_SCHEMA)
    odd = spellings.odd_spellings(hash_rows)
    assert sorted(map(tuple, odd.collect())) == [("cadena", " acme", "Acme", 1), ("cadena", "ACME ", "Acme", 1), ("color", "b", "B", 1)]
    right = spellings.conformed_hash(hash_rows, odd)
    assert right.count() == 10 and spellings.odd_spellings(right).isEmpty()
