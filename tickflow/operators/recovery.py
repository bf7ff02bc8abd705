"""Items that were refused when their ticket arrived and became usable once the lookup hash was corrected.

A ticket of a store that the hash does not know yet, or an item whose product lacks
a field, is refused on arrival. Later edits often supply what was missing. An item
is recovered at the first edit after its arrival that leaves its store and its
product usable at the same time, with the attributes that they have then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import dot_decimal_to_money
from tickflow.operators import enrich
from tickflow.operators.ingest import accepted_tickets, parse_tickets
from tickflow.schemas import LINE_KEY, MONEY, PRODUCT_COLUMNS, SALE_LINE_COLUMNS, STORE_COLUMNS

_ITEM = ["topic_partition", "msg_offset", "item_pos", "arrival_ts", "ticket_id", "sale_ts", "payment_method", "store_id",
         "product_id", "token", "price"]
RECOVERED_COLUMNS = [*LINE_KEY, "reason", "recovered_ts", "arrival_ts", *[c for c in SALE_LINE_COLUMNS if c not in (*LINE_KEY, "arrival_ts")]]


def items_at_arrival(messages: DataFrame, live: enrich.Dimensions) -> DataFrame:
    """Every basket item of a valid ticket, with the attributes at its arrival and why it is no sale line.

    ``reason`` is null for sale lines; a fault of the store comes before one of the product.
    """
    tickets = enrich.join_stores(accepted_tickets(parse_tickets(messages)), live)
    items = enrich.join_products(enrich.explode_items(tickets), live).withColumn("price", dot_decimal_to_money(F.col("price_text")))
    of_store, of_item = enrich.message_reason(items), enrich.item_reason()
    malformed = of_item.eqNullSafe(F.lit(enrich.BAD_ITEM))
    return items.select(*_ITEM, *STORE_COLUMNS, *PRODUCT_COLUMNS,
                        F.when(malformed, of_item).otherwise(F.coalesce(of_store, of_item)).alias("reason"))


def items_to_settle(items: DataFrame) -> DataFrame:
    """What the settlement needs of :func:`items_at_arrival`: no attributes, and texts only of refused items, to try them again."""
    texts = ("payment_method", "product_id", "token")
    return items.select(*[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) if c in texts else c for c in _ITEM], "reason")


def lines_at_arrival(items: DataFrame) -> DataFrame:
    """The items that were sale lines when they arrived, with those columns of the fact table that ``items`` has."""
    lines = items.where(F.col("reason").isNull()).withColumn("line_id", enrich.line_id())
    return lines.select(*[c for c in SALE_LINE_COLUMNS if c in lines.columns])


def _usable_stretches(versions: DataFrame, key: str, complete: str) -> DataFrame:
    """The longest periods in which a key can be used without a break: ``key, since, until`` (null: open)."""
    usable = versions.where(complete).select(key, "valid_from", "valid_to").distinct()
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    starts = usable.withColumn("_starts", (~F.lag("valid_to").over(in_time).eqNullSafe(F.col("valid_from"))).cast("int"))
    numbered = starts.withColumn("_stretch", F.sum("_starts").over(in_time))
    return numbered.groupBy(key, "_stretch").agg(
        F.min_by("valid_from", F.coalesce(F.unix_micros("valid_from"), F.lit(enrich.ALWAYS_BUCKET))).alias("since"),
        F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("until")).drop("_stretch")


def _before(time: Column, end: Column) -> Column:
    return end.isNull() | (time < end)


def recovered_lines(items: DataFrame, live: enrich.Dimensions) -> DataFrame:
    """The refused items of :func:`items_at_arrival` that a later edit of the hash turns into sale lines.

    Items meet only the stretches in which their store and product can be used, of which
    a key has one more than the times it broke, and not its many versions.
    """
    refused = items.where(F.col("reason").isNotNull() & (F.col("reason") != enrich.BAD_ITEM)).select(*_ITEM, "reason")
    stores = enrich.bounded_broadcast(_usable_stretches(live.stores, "store_key", "store_complete"))
    products = enrich.bounded_broadcast(_usable_stretches(live.products, "product_key", "product_complete"))
    i, s, p = refused.alias("i"), stores.alias("s"), products.alias("p")
    both = F.greatest("s.since", "p.since")
    tried = (i.join(s, (F.col("i.store_id").cast("string") == F.col("s.store_key")) & _before(F.col("i.arrival_ts"), F.col("s.until")))
             .join(p, (F.col("i.product_id") == F.col("p.product_key")) & _before(F.col("i.arrival_ts"), F.col("p.until")))
             .where((both > F.col("i.arrival_ts")) & _before(both, F.col("s.until")) & _before(both, F.col("p.until"))))
    values = [c for c in refused.columns if c not in LINE_KEY]
    found = (tried.groupBy(*[F.col(f"i.{c}") for c in LINE_KEY])
             .agg(F.min(both).alias("recovered_ts"), F.any_value(F.struct(*[F.col(f"i.{c}") for c in values])).alias("v"))
             .select(*LINE_KEY, "recovered_ts", *[f"v.{c}" for c in values]))
    # The lookups go by arrival_ts, so the item arrives anew when it can be used.
    again = found.withColumnRenamed("arrival_ts", "sent_ts").withColumn("arrival_ts", F.col("recovered_ts"))
    again = enrich.join_products(enrich.join_stores(again, live), live)
    lines = again.withColumn("arrival_ts", F.col("sent_ts")).withColumn("line_id", enrich.line_id())
    return lines.select(*RECOVERED_COLUMNS)


def daily_settlement(lines: DataFrame, recovered: DataFrame) -> DataFrame:
    """Each store's revenue by day of sale: counted live, recovered later, and counted again because a ticket was resent.

    Of all rows for one item of a ticket, that of the earliest message counts. Sums and
    first rows are taken in groupings that pre-aggregate, so no ticket's copies gather in one task.
    """
    columns = ["ticket_id", *LINE_KEY, "arrival_ts", "sale_ts", "store_id", "price"]
    rows = lines.select(*columns, F.lit(False).alias("late")).unionByName(recovered.select(*columns, F.lit(True).alias("late")))
    rows = rows.withColumn("day", F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("sale_ts"))))
    none = F.lit(0).cast(MONEY)
    all_rows = rows.select("day", "store_id", F.lit(0).cast("long").alias("sales"), F.when(~F.col("late"), F.col("price")).otherwise(none).alias("live"),
                           F.when(F.col("late"), F.col("price")).otherwise(none).alias("recovered"), none.alias("final"))
    first = rows.groupBy("ticket_id", "item_pos").agg(
        F.min_by(F.struct("day", "store_id", "price"), F.struct("arrival_ts", "topic_partition", "msg_offset")).alias("f"))
    counted = first.select("f.day", "f.store_id", F.lit(1).cast("long").alias("sales"), none.alias("live"), none.alias("recovered"),
                           F.col("f.price").alias("final"))
    total = all_rows.unionByName(counted).groupBy("day", "store_id").agg(*[F.sum(c).alias(c) for c in ("sales", "live", "recovered", "final")])
    return total.select("day", "store_id", "sales", F.col("live").cast(MONEY).alias("live_revenue"),
                        F.col("recovered").cast(MONEY).alias("recovered_revenue"),
                        (F.col("live") + F.col("recovered") - F.col("final")).cast(MONEY).alias("repeated_revenue"),
                        F.col("final").cast(MONEY).alias("final_revenue"))
