"""Top-k within groups.

``row_number() <= k`` lets Spark insert a partial group limit before the
shuffle, so at most k rows per group and input partition travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 5


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int = TOP) -> DataFrame:
    """Rows ranked 1..k within each partition group, with ``rank`` (INT)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_stores_per_brand(store_sales: DataFrame, k: int = TOP) -> DataFrame:
    ranked = top_k(store_sales, ["window_start", "brand"], [F.desc("revenue"), F.asc("store_id")], k)
    return ranked.select("window_start", "window_end", "brand", "rank", "store_id", "revenue")


def top_products_per_brand(product_units: DataFrame, k: int = TOP) -> DataFrame:
    ranked = top_k(product_units, ["window_start", "brand"],
                   [F.desc("units"), F.asc("product_class"), F.asc("model")], k)
    return ranked.select("window_start", "window_end", "brand", "rank", "product_class", "model", "units")


def top_colors(color_units: DataFrame, k: int = TOP) -> DataFrame:
    ranked = top_k(color_units, ["window_start"], [F.desc("units"), F.asc("color")], k)
    return ranked.select("window_start", "window_end", "rank", "color", "units")
