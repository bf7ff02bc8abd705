"""Named batch queries over a data folder; each is a function of ``(spark, folder)``.

Every query reads the stored tables of the folder and returns a DataFrame
without running it. Streaming queries live in :mod:`tickflow.plans.stream_queries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import baskets, cells, changes, drift, enrich, forecast, ingest, kpis, ranking, reports, running, spellings, tables
from tickflow.plans.catalog import Catalog
from tickflow.schemas import MESSAGE_KEY
from tickflow.session import materialize, work_dir
from tickflow.sources import lookup
from tickflow.sources.feed import distinct_messages
from tickflow.streaming.sinks import KeyedTable


def _lines(cat: Catalog, dims: enrich.Dimensions | None = None) -> DataFrame:
    return enrich.enrich_sale_lines(cat.messages(), dims or cat.dimensions())


# ---- parsing and enrichment -------------------------------------------------

def read_ticket_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message once with its position, key, arrival time and raw text (batch read)."""
    return Catalog(spark, folder).messages().select(
        "topic_partition", "msg_offset", "msg_key", "arrival_ts", "value")


def parse_tickets(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_tickets(Catalog(spark, folder).messages())
    return parsed.select("topic_partition", "msg_offset", "ticket_id", "store_id", "sale_ts",
                         "payment_method", "items", "status")


def accepted_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tickets of the feed in the ticket-table columns (batch form of ingestion)."""
    return ingest.ingest_view(ingest.parse_tickets(Catalog(spark, folder).messages()))


def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.store_dimension(Catalog(spark, folder).lookup_hash())


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.product_dimension(Catalog(spark, folder).lookup_hash())


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    tickets = ingest.ingest_view(ingest.parse_tickets(Catalog(spark, folder).messages()))
    return enrich.explode_items(tickets).select(
        "topic_partition", "msg_offset", "ticket_id", "store_id", "sale_ts", "item_pos", "token",
        "product_id", "price_text")


def join_stores(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    tickets = ingest.ingest_view(ingest.parse_tickets(cat.messages()))
    return enrich.join_stores(tickets, cat.dimensions()).select(
        "topic_partition", "msg_offset", "ticket_id", "store_id", "sale_ts", "brand", "section", "country",
        "store_region", "sales_zone")


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    tickets = ingest.ingest_view(ingest.parse_tickets(cat.messages()))
    items = enrich.join_products(enrich.explode_items(tickets), cat.dimensions())
    return items.select("topic_partition", "msg_offset", "item_pos", "product_id", "profit", "color",
                        "size_label", "product_name", "model", "product_class")


def enrich_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(Catalog(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return enrich.rejected_records(cat.messages(), cat.dimensions())


# ---- KPIs -------------------------------------------------------------------

def brand_sales_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.brand_sales_hourly(_lines(Catalog(spark, folder)))


def country_sales_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.country_sales_hourly(_lines(Catalog(spark, folder)))


def zone_sales_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zone_sales_hourly(_lines(Catalog(spark, folder)))


def total_sales_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.total_sales_tumbling(_lines(Catalog(spark, folder)))


def store_sales_sliding(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    dims = cat.dimensions()
    return kpis.store_sales_sliding(_lines(cat, dims), dims.stores)


def product_units_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.product_units_sliding(_lines(Catalog(spark, folder)))


def color_units_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.color_units_sliding(_lines(Catalog(spark, folder)))


def color_units_running(spark: SparkSession, folder: str) -> DataFrame:
    return running.color_units_running(_lines(Catalog(spark, folder)))


def product_units_running(spark: SparkSession, folder: str) -> DataFrame:
    return running.product_units_running(_lines(Catalog(spark, folder)))


def top_stores_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_stores_per_brand(store_sales_sliding(spark, folder))


def top_products_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_products_per_brand(product_units_sliding(spark, folder))


def top_colors(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_colors(color_units_sliding(spark, folder))


def arrival_time_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue per brand with lines placed by message arrival time (batch form)."""
    return kpis.brand_sales_hourly(_lines(Catalog(spark, folder)), time_col="arrival_ts")


def arrival_time_store_sales_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding per-store revenue with lines placed by message arrival time (batch form)."""
    cat = Catalog(spark, folder)
    dims = cat.dimensions()
    return kpis.store_sales_sliding(_lines(cat, dims), dims.stores, time_col="arrival_ts")


def brand_sales_hourly_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue per brand counting each ticket line once across resends."""
    lines = _lines(Catalog(spark, folder))
    first = lines.groupBy("ticket_id", "item_pos").agg(
        F.min_by(F.struct(*lines.columns), F.struct("arrival_ts", "topic_partition", "msg_offset")).alias("l"))
    return kpis.brand_sales_hourly(first.select("l.*"))


# ---- keyed result tables ----------------------------------------------------

def sale_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sale_lines_table(_lines(Catalog(spark, folder)))


def store_sales_table(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    cat = Catalog(spark, folder)
    dims = cat.dimensions()
    return tables.store_sales_table(_lines(cat, dims), dims.stores, as_of)


def product_units_table(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return tables.product_units_table(_lines(Catalog(spark, folder)), as_of)


def color_units_table(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return tables.color_units_table(_lines(Catalog(spark, folder)), as_of)


def brand_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.brand_sales_table(brand_sales_hourly(spark, folder))


def country_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.country_sales_table(country_sales_hourly(spark, folder))


# ---- wide-column layout -----------------------------------------------------

def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cells.to_cells(sale_lines_table(spark, folder))


def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cells.row_keys(_lines(Catalog(spark, folder)))


def kpi_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-column export of the five stored KPI tables, all built from one materialised set of lines."""
    cat = Catalog(spark, folder)
    dims = cat.dimensions()
    lines = materialize(_lines(cat, dims))
    return cells.kpi_cells({
        "store": tables.store_sales_table(lines, dims.stores),
        "brand": tables.brand_sales_table(kpis.brand_sales_hourly(lines)),
        "country": tables.country_sales_table(kpis.country_sales_hourly(lines)),
        "product": tables.product_units_table(lines),
        "color": tables.color_units_table(lines),
    })


# ---- change logs ------------------------------------------------------------

def invalid_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.invalid_changes(Catalog(spark, folder).cell_mutations())


def changes_put(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_put(Catalog(spark, folder).cell_mutations())


def changes_put_versioned(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_put_versioned(Catalog(spark, folder).cell_mutations())


def changes_increment(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_increment(Catalog(spark, folder).cell_mutations())


def changes_append(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_append(Catalog(spark, folder).cell_mutations())


def changes_delete_row(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_delete_row(Catalog(spark, folder).cell_mutations())


def changes_delete_family(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_delete_family(Catalog(spark, folder).cell_mutations())


def changes_delete_column(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_delete_column(Catalog(spark, folder).cell_mutations())


def changes_delete_version(spark: SparkSession, folder: str) -> DataFrame:
    return changes.changes_delete_version(Catalog(spark, folder).cell_mutations())


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.apply_changes(Catalog(spark, folder).cell_mutations())


def fact_cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cells.fact_cells_to_rows(apply_changes(spark, folder))


def cells_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cells.cells_current_rows(apply_changes(spark, folder))


# ---- dimensions -------------------------------------------------------------

def stores_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Store table after the timed edits up to ``as_of`` (all edits when None)."""
    cat = Catalog(spark, folder)
    return lookup.stores_as_of(cat.lookup_hash(), cat.lookup_updates(), as_of)


def products_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Product table after the timed edits up to ``as_of`` (all edits when None)."""
    cat = Catalog(spark, folder)
    return lookup.products_as_of(cat.lookup_hash(), cat.lookup_updates(), as_of)


def dimension_change_history(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return lookup.change_history(cat.lookup_hash(), cat.lookup_updates())


def dimension_issues(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.dimension_issues(Catalog(spark, folder).lookup_hash())


def enrich_live_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines enriched against the hash as it stood when each message arrived (batch form)."""
    cat = Catalog(spark, folder)
    return enrich.enrich_sale_lines(cat.messages(), cat.live_dimensions())


# ---- reports ----------------------------------------------------------------

def _classified(cat: Catalog):
    dims = cat.dimensions()
    classified = enrich.classify_messages(cat.messages(), dims)
    return classified, enrich.classify_items(classified, dims)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_summary(rejected_records(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    classified, items = _classified(Catalog(spark, folder))
    return reports.basket_size_distribution(classified, items)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lines = materialize(_lines(Catalog(spark, folder)))
    return reports.revenue_reconciliation(lines, kpis.brand_sales_hourly(lines), kpis.country_sales_hourly(lines),
                                          kpis.zone_sales_hourly(lines))


def duplicate_ticket_report(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_tickets(Catalog(spark, folder).messages())
    return reports.duplicate_ticket_report(ingest.accepted_tickets(parsed))


def late_arrival_report(spark: SparkSession, folder: str, allowance_seconds: int = 600) -> DataFrame:
    parsed = ingest.parse_tickets(Catalog(spark, folder).messages())
    return reports.late_arrival_report(ingest.accepted_tickets(parsed), allowance_seconds)


def feed_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    classified, items = _classified(cat)
    return reports.feed_volume_hourly(cat.feed(), classified, items)


def unknown_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    classified, items = _classified(Catalog(spark, folder))
    return reports.unknown_keys_report(classified, items)


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return reports.offset_gap_report(cat.feed(), cat.messages())


def profit_by_brand_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and margin per brand and hour, for pricing."""
    return reports.profit_by_brand_hourly(_lines(Catalog(spark, folder)))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, lines and revenue per payment method and hour, for till and channel monitoring."""
    cat = Catalog(spark, folder)
    return reports.payment_method_mix(ingest.accepted_tickets(ingest.parse_tickets(cat.messages())), _lines(cat))


def daily_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tickets, lines, products, revenue and profit by zone, country, brand and section, with every subtotal."""
    cat = Catalog(spark, folder)
    # Dealt by message, the lines need no shuffle to find each ticket's first one.
    messages = distinct_messages(cat.feed().repartition(*MESSAGE_KEY))
    return reports.daily_sales_cube(enrich.enrich_sale_lines(messages, cat.dimensions()))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product groups in the baskets of each brand, for cross-selling."""
    return baskets.products_bought_together(tables.sale_lines_table(_lines(Catalog(spark, folder)), baskets.BASKET_COLUMNS))


def store_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines per store that the hash enriches differently at their arrival and at the end of the period."""
    cat = Catalog(spark, folder)
    at_end = enrich.Dimensions.from_hash(lookup.hash_as_of(cat.lookup_hash(), cat.lookup_updates(), None))
    return drift.store_attribute_drift(cat.messages(), cat.live_dimensions(), at_end)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per day, brand and product group, beside what was sold, for restocking."""
    return forecast.demand_forecast(materialize(_lines(Catalog(spark, folder)).select(
        *forecast.GROUP, "sale_ts", "arrival_ts")))


def conform_lookup_values(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Lookup values that differ only in case or outer white space, with the sales affected; writes the corrected hash.

    The corrected hash is a table keyed by ``hkey`` and ``field`` in ``run_folder``.
    """
    cat = Catalog(spark, folder)
    odd = materialize(spellings.odd_spellings(cat.lookup_hash()))
    corrected = KeyedTable(run_folder or work_dir(spark, "conform_lookup_values"), ["hkey", "field"])
    corrected.write_batch(spellings.conformed_hash(cat.lookup_hash(), odd), 0)
    return spellings.sales_by_spelling(odd, _lines(cat))
