"""Operational reports on the feed, the quarantine and the KPIs.

All are aggregations with map-side partial aggregation, so hot stores or
busy hours only add rows to partial aggregates, never to one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timefmt import hour_start
from tickflow.operators.enrich import UNKNOWN_PRODUCT, UNKNOWN_STORE
from tickflow.operators.kpis import from_cents, to_cents
from tickflow.schemas import MONEY

MESSAGE_LEVEL = "message"
ITEM_LEVEL = "item"


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejects per arrival hour, level (message or item) and reason."""
    level = F.when(F.col("item_pos").isNull(), F.lit(MESSAGE_LEVEL)).otherwise(F.lit(ITEM_LEVEL))
    return (rejected.groupBy(hour_start(F.col("arrival_ts")).alias("hour"), level.alias("level"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


def basket_size_distribution(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """Messages and produced sale lines per basket size (elements in the basket).

    ``parsed`` are the parsed messages; ``items`` the classified items of
    messages accepted by enrichment, carrying ``basket_size``.
    """
    accepted = parsed.filter(F.col("status").isNull())
    tickets = accepted.groupBy(F.size("items").alias("basket_size")).agg(F.count(F.lit(1)).alias("tickets"))
    lines = (items.filter(F.col("item_reason").isNull()).groupBy("basket_size")
             .agg(F.count(F.lit(1)).alias("lines")))
    out = tickets.join(lines, "basket_size", "left")
    return out.select(F.col("basket_size").cast("int"), "tickets",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def revenue_reconciliation(lines: DataFrame, brand: DataFrame, country: DataFrame, zone: DataFrame) -> DataFrame:
    """Per hour: line count and revenue, and the revenue summed over each hourly KPI."""
    base = lines.groupBy(hour_start(F.col("sale_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast(MONEY).alias("line_revenue"))

    def total(kpi: DataFrame, name: str) -> DataFrame:
        return kpi.groupBy(F.col("window_start").alias("hour")).agg(F.sum("revenue").cast(MONEY).alias(name))

    out = (base.join(total(brand, "brand_revenue"), "hour", "left")
           .join(total(country, "country_revenue"), "hour", "left")
           .join(total(zone, "zone_revenue"), "hour", "left"))
    balanced = (F.coalesce(F.col("line_revenue") == F.col("brand_revenue"), F.lit(False))
                & F.coalesce(F.col("line_revenue") == F.col("country_revenue"), F.lit(False))
                & F.coalesce(F.col("line_revenue") == F.col("zone_revenue"), F.lit(False)))
    return out.select("hour", "lines", "line_revenue", "brand_revenue", "country_revenue", "zone_revenue",
                      balanced.alias("balanced"))


def duplicate_ticket_report(accepted: DataFrame) -> DataFrame:
    """Tickets carried by two or more messages, with arrival span and whether copies agree."""
    first = F.struct("arrival_ts", "topic_partition", "msg_offset")
    out = accepted.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by("store_id", first).alias("store_id"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
        (F.min("value") == F.max("value")).alias("identical"))
    return out.filter(F.col("messages") >= 2).select(
        "ticket_id", "store_id", "messages", "first_arrival_ts", "last_arrival_ts", "identical")


def late_arrival_report(accepted: DataFrame, allowance_seconds: int = 600) -> DataFrame:
    """Per store: messages, late ones (delay above the allowance), early ones and the largest delay."""
    delay = F.expr("(unix_micros(arrival_ts) - unix_micros(sale_ts)) div 1000000")
    with_delay = accepted.withColumn("delay", delay)
    return with_delay.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("delay") > allowance_seconds, 1)).alias("late_tickets"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early_tickets"),
        F.max("delay").alias("max_delay_seconds"))


def feed_volume_hourly(feed: DataFrame, classified: DataFrame, items: DataFrame) -> DataFrame:
    """Per arrival hour: feed rows, distinct messages, redeliveries, accepted and rejected
    messages, sale lines and rejected items."""
    hour = hour_start(F.col("arrival_ts")).alias("hour")
    rows = feed.groupBy(hour).agg(F.count(F.lit(1)).alias("rows"))
    msgs = classified.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted_tickets"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_tickets"))
    its = items.groupBy(hour).agg(
        F.count(F.when(F.col("item_reason").isNull(), 1)).alias("lines"),
        F.count(F.when(F.col("item_reason").isNotNull(), 1)).alias("rejected_items"))
    out = rows.join(msgs, "hour", "left").join(its, "hour", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "hour", "rows", F.coalesce("messages", zero).alias("messages"),
        (F.col("rows") - F.coalesce("messages", zero)).alias("redelivered"),
        F.coalesce("accepted_tickets", zero).alias("accepted_tickets"),
        F.coalesce("rejected_tickets", zero).alias("rejected_tickets"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("rejected_items", zero).alias("rejected_items"))


def unknown_keys_report(classified: DataFrame, items: DataFrame) -> DataFrame:
    """Store and product ids missing from the lookup hash, with reference counts and arrival span."""
    stores = classified.filter(F.col("reason") == UNKNOWN_STORE).select(
        F.lit("store").alias("kind"), F.col("store_id").cast("string").alias("id"), "arrival_ts")
    products = items.filter(F.col("item_reason") == UNKNOWN_PRODUCT).select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), "arrival_ts")
    return stores.unionByName(products).groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("references"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"))


def offset_gap_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct messages, missing offsets and redeliveries.

    Distinct offsets are counted from the already de-duplicated messages, so
    the count is spread over all tasks rather than one task per partition.
    """
    raw = feed.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
        F.min("arrival_ts").alias("first_arrival_ts"), F.max("arrival_ts").alias("last_arrival_ts"))
    distinct = messages.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("messages"))
    out = raw.join(distinct, "topic_partition")
    return out.select(
        "topic_partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "first_arrival_ts", "last_arrival_ts")


def profit_by_brand_hourly(lines: DataFrame) -> DataFrame:
    """Revenue, profit and margin (profit over revenue, null without revenue) per brand and tumbling hour."""
    revenue, profit = F.sum("price").cast(MONEY), F.sum("profit").cast(MONEY)
    hourly = lines.groupBy(F.window("sale_ts", "1 hour"), "brand").agg(revenue.alias("revenue"), profit.alias("profit"))
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return hourly.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "brand",
                         "revenue", "profit", margin.alias("margin"))


def payment_method_mix(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted messages, their sale lines and revenue per payment method (exact text) and tumbling hour.

    Both inputs are reduced to one row per hour and method before they meet.
    """
    key = ["window", "payment_method"]
    tickets = accepted.groupBy(F.window("sale_ts", "1 hour").alias("window"), "payment_method").agg(F.count("*").alias("tickets"))
    sold = lines.groupBy(F.window("sale_ts", "1 hour").alias("window"), "payment_method").agg(
        F.count("*").alias("lines"), F.sum("price").cast(MONEY).alias("revenue"))
    return tickets.join(sold, key, "left").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "payment_method", "tickets",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


CUBE_COLUMNS = ["sales_zone", "country", "brand", "section"]


def daily_sales_cube(lines: DataFrame) -> DataFrame:
    """Tickets, lines, products, revenue and profit per day, by zone, country, brand and section with every subtotal.

    A null attribute stands for all its values. Lines are first added up per day,
    attributes and product, which leaves no more rows than stores and products allow;
    only those rows are repeated for the 16 groupings. A message has one store and
    one sale time, so tickets add up like lines; products are counted anew.
    """
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("sale_ts"))).alias("day")
    per_ticket = Window.partitionBy("topic_partition", "msg_offset").orderBy("item_pos")
    fine = (lines.withColumn("is_first", F.row_number().over(per_ticket) == 1).groupBy(day, *CUBE_COLUMNS, "product_id")
            .agg(F.count_if("is_first").alias("tickets"), F.count("*").alias("lines"),
                 F.sum(to_cents(F.col("price"))).alias("revenue"), F.sum(to_cents(F.col("profit"))).alias("profit")))
    every = [[c for k, c in enumerate(CUBE_COLUMNS) if mask >> k & 1] for mask in range(1 << len(CUBE_COLUMNS))]
    cube = fine.groupingSets([[F.col("day"), *map(F.col, kept)] for kept in every], "day", *CUBE_COLUMNS).agg(
        F.sum("tickets").alias("tickets"), F.sum("lines").alias("lines"), F.count_distinct("product_id").alias("products"),
        from_cents(F.sum("revenue")).alias("revenue"), from_cents(F.sum("profit")).alias("profit"))
    return cube.select("day", *CUBE_COLUMNS, "tickets", "lines", "products", "revenue", "profit")
