"""Sale lines whose attributes depend on when the lookup hash is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators import enrich
from tickflow.operators.ingest import accepted_tickets, parse_tickets
from tickflow.schemas import MONEY, PRODUCT_COLUMNS, STORE_COLUMNS


def _prefixed(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: prefix + c for c in columns})


def store_attribute_drift(messages: DataFrame, at_arrival: enrich.Dimensions, at_end: enrich.Dimensions) -> DataFrame:
    """Per store, how many sale lines and how much revenue two states of the lookup hash enrich differently.

    Every basket item looks up its store and product in both states in one pass, so
    the items are neither enriched twice nor matched with themselves.
    """
    states = {"a_": at_arrival, "e_": at_end}
    rows = accepted_tickets(parse_tickets(messages))
    for prefix, dims in states.items():
        rows = _prefixed(enrich.join_stores(rows, dims), [*STORE_COLUMNS, "store_known", "store_complete"], prefix)
    rows = enrich.explode_items(rows.where("a_store_complete or e_store_complete"))
    for prefix, dims in states.items():
        rows = _prefixed(enrich.join_products(rows, dims), [*PRODUCT_COLUMNS, "product_known", "product_complete"], prefix)
    rows = rows.withColumn("price", enrich.dot_decimal_to_money(F.col("price_text"))).where("price is not null and item_quoted")
    for prefix in states:
        rows = rows.withColumn(prefix + "line", F.col(prefix + "store_complete") & F.col(prefix + "product_complete"))

    def differs(columns):
        same = F.lit(True)
        for c in columns:
            same = same & F.col("a_" + c).eqNullSafe(F.col("e_" + c))
        return F.col("a_line") & F.col("e_line") & ~same

    store, product = differs(STORE_COLUMNS), differs(PRODUCT_COLUMNS)
    drifted = store | product | (F.col("a_line") != F.col("e_line"))
    return (rows.where("a_line or e_line").groupBy("store_id").agg(
        F.count_if("a_line").alias("lines_at_arrival"), F.count_if("e_line").alias("lines_at_end"),
        F.count_if(store).alias("store_changed"), F.count_if(product).alias("product_changed"),
        F.count_if(drifted).alias("drifted_lines"),
        F.sum(F.when(drifted, F.col("price")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("drifted_revenue")))
