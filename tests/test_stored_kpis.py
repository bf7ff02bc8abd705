"""Keyed tables over snapshots, corrections and restarts, and the KPI tables built on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_folders import folder
from tickflow.operators import baskets, enrich, kpis, tables
from tickflow.plans import queries, stream_queries
from tickflow.plans.catalog import Catalog
from tickflow.streaming import sinks, stored_kpis


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k string, v long")


def test_keyed_table_reads_snapshot_and_later_batches_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 3)
    table = sinks.KeyedTable(str(tmp_path / "t"), ["k"])
    for batch in range(5):
        table.write_batch(_rows(spark, ("a", batch), (f"b{batch}", batch)), batch)
    current = table.read(spark)
    assert dict(current.collect()) == {"a": 4, "b0": 0, "b1": 1, "b2": 2, "b3": 3, "b4": 4}
    opened = {(file.split("/")[-3], int(file.split("/")[-2].removeprefix("table_version="))) for file in current.inputFiles()}
    assert opened == {("snapshots", 2000), ("batches", 3000), ("batches", 4000)}


def test_corrections_stand_until_the_stream_writes_the_key_again(spark, tmp_path):
    table = sinks.KeyedTable(str(tmp_path / "t"), ["k"])
    table.write_batch(_rows(spark, ("a", 1), ("b", 1)), 0)
    table.correct(_rows(spark, ("a", 7)))
    table.write_batch(_rows(spark, ("b", 2)), 1)
    assert dict(table.read(spark).collect()) == {"a": 7, "b": 2}
    table.write_batch(_rows(spark, ("a", 3)), 2)
    assert dict(table.read(spark).collect()) == {"a": 3, "b": 2}


def test_one_batch_of_distinct_keys_is_read_without_a_shuffle(spark, tmp_path, capsys):
    table = sinks.KeyedTable(str(tmp_path / "t"), ["k"], distinct_keys=True)
    table.write_batch(_rows(spark, ("a", 1), ("b", 1)), 0)
    table.read(spark).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert dict(table.read(spark).collect()) == {"a": 1, "b": 1}
    table.write_batch(_rows(spark, ("b", 2)), 1)
    assert dict(table.read(spark).collect()) == {"a": 1, "b": 2}
    table.write_snapshot(spark)
    assert dict(table.read(spark).collect()) == {"a": 1, "b": 2}


@pytest.fixture(scope="module")
def catalog(spark):
    return Catalog(spark, folder("sf0.001"))


def test_kpi_tables_agree_however_messages_are_dealt_to_batches(spark, catalog, tmp_path):
    """Batches overlap, so every fifth message is delivered twice, and the last batch is written again as after a stop."""
    dims = catalog.live_dimensions()
    whole, parts = stored_kpis.StoredKpis(str(tmp_path / "whole")), stored_kpis.StoredKpis(str(tmp_path / "parts"))
    whole.write_batch(catalog.feed(), dims, 0)
    for batch in (0, 1, 2, 2):
        parts.write_batch(catalog.feed().where(f"msg_offset % 3 = {batch} or msg_offset % 5 = 0"), dims, batch)
    expected, found = (stored_kpis.all_kpi_rows(spark, out) for out in (whole, parts))
    assert expected.exceptAll(found).isEmpty() and found.exceptAll(expected).isEmpty()
    facts, lines = parts.sale_lines(spark), queries.enrich_live_dimensions(spark, folder("sf0.001"))
    assert sorted(facts.collect()) == sorted(tables.sale_lines_table(lines).collect())
    revenue = found.groupBy("source").agg(F.sum("revenue").alias("r")).where("source in ('brand', 'country')").collect()
    assert {row["r"] for row in revenue} == {whole.lines.read(spark).agg(F.sum("price")).first()[0]}


def test_a_run_goes_on_in_its_folder(spark, tmp_path):
    first = stream_queries.brand_sales_table(spark, folder("sf0.001"), str(tmp_path / "run")).collect()
    again = stream_queries.brand_sales_table(spark, folder("sf0.001"), str(tmp_path / "run"))
    assert sorted(first) == sorted(again.collect())
    batches = [name for name in os.listdir(tmp_path / "run" / "tables" / "brand" / "batches") if name.startswith("table_version=")]
    assert len(batches) == 1


@pytest.mark.parametrize("as_of", ["2026-03-04 13:17:30", "2026-03-04 13:00:00"])
def test_stored_units_equal_literal_overwriting(spark, as_of):
    lines = queries.enrich_sale_lines(spark, folder("sf0.001"))
    windows = kpis.color_units_sliding(lines).where(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    written = windows.groupBy(tables.hour_start(F.col("last_sale_ts")).alias("hour"), "color").agg(
        F.max_by(F.struct("window_end", "last_sale_ts", "units"), "window_end").alias("w")).select("hour", "color", "w.*")
    stored = tables.color_units_table(lines, as_of)
    assert written.exceptAll(stored).isEmpty() and stored.exceptAll(written).isEmpty() and not stored.isEmpty()


def test_restating_twice_changes_nothing(spark, tmp_path):
    for _ in range(2):
        stream_queries.restate_late_hours(spark, folder("sf0.001"), str(tmp_path / "run"))
    table = sinks.KeyedTable(str(tmp_path / "run" / "brand"), ["hour", "brand"])
    right = queries.brand_sales_table(spark, folder("sf0.001"))
    assert right.join(table.read(spark), ["hour", "brand", "revenue"], "left_anti").isEmpty()
    assert len([name for name in os.listdir(table.batches) if name.startswith("table_version=")]) == 2


def test_keyed_table_reads_only_the_named_columns(spark, tmp_path):
    table = sinks.KeyedTable(str(tmp_path), ["k"], ["at"])
    table.write_batch(spark.createDataFrame([(1, 2, "new", "x"), (1, 1, "old", "y")], "k int, at int, v string, w string"), 0)
    assert [row.asDict() for row in table.read(spark, columns=["v"]).collect()] == [{"k": 1, "at": 2, "v": "new"}]


@pytest.mark.parametrize("most", [0, 10])
def test_fact_table_shuffles_only_lines_written_several_times(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(sinks, "MOST_REWRITTEN", most)
    table = sinks.KeyedTable(str(tmp_path), ["k"], ["at"], few_rewrites=True)
    table.write_batch(spark.createDataFrame([("a", 2, 20), ("a", 1, 10), (None, 1, 1), (None, 3, 3), ("b", 1, 5)], "k string, at int, v int"), 0)
    table.write_batch(spark.createDataFrame([("c", 1, 7), ("b", 1, 6)], "k string, at int, v int"), 1)
    found = table.read(spark)
    assert {tuple(row) for row in found.collect()} == {("a", 2, 20), (None, 3, 3), ("b", 1, 6), ("c", 1, 7)} and found.count() == 4
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == (most > 0)


def test_stored_units_are_grouped_once(catalog):
    """The last pane of an hour is known from the next one, so only the panes themselves need grouping."""
    lines = enrich.enrich_sale_lines(catalog.messages(), catalog.dimensions()).localCheckpoint()
    assert tables.product_units_table(lines)._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_fact_table_sorts_only_the_columns_asked_for(catalog, capsys):
    lines = enrich.enrich_sale_lines(catalog.messages(), catalog.dimensions())
    few = tables.sale_lines_table(lines, baskets.BASKET_COLUMNS)
    few.explain()
    latest = [step for step in capsys.readouterr().out.splitlines() if "max_by" in step]
    assert latest and not any("product_name" in step for step in latest)
    assert few.exceptAll(tables.sale_lines_table(lines).select(*baskets.BASKET_COLUMNS)).isEmpty()


def test_sales_cube_deals_lines_by_message_once(spark, capsys):
    queries.daily_sales_cube(spark, folder("sf0.001")).explain()
    assert capsys.readouterr().out.count("hashpartitioning(topic_partition") == 1
