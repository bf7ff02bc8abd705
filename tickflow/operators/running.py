"""Running aggregates in a total order, robust to hot keys.

A plain ``count() over (partition by key order by ...)`` sends every row of a
key to one task; with a handful of colors or brands that is one task per key
whatever the cluster size. Instead the order is cut into consecutive buckets:

1. a running aggregate inside each (key, bucket), partitioned by both;
2. per (key, bucket) totals, pre-aggregated before their shuffle, and a
   running aggregate of earlier buckets per key over that small table (the carry);
3. the carry joined back on (key, bucket) and combined. With many keys it is nearly
   as long as the rows themselves, so it is merged in and never broadcast.

The bucket must be monotone in the order, e.g. the sale time cut into
minutes when the order starts with the sale time, or a sequence number
divided by a block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timefmt import MICROS
from tickflow.session import materialize

LINE_ORDER = ["sale_ts", "ticket_id", "item_pos", "topic_partition", "msg_offset"]
DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("bigint")


def running_aggregate(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: Column,
                      how: str, name: str, include_current: bool = True,
                      descending: bool = False) -> DataFrame:
    """Add ``name``: ``how`` (``sum`` or ``max``) of ``value`` over the rows of the same key
    before (and with ``include_current``, at) each row in ``order``.

    ``descending`` says the order runs from high to low buckets. Rows with no
    earlier rows get 0 for ``sum`` and null for ``max``.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    base = df.withColumn("_bucket", bucket).withColumn("_value", value)
    part = [*keys, "_bucket"]
    end = Window.currentRow if include_current else -1
    in_bucket = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_local", agg("_value").over(in_bucket))
    totals = base.groupBy(*part).agg(agg("_value").alias("_total"))
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, agg("_total").over(earlier).alias("_carry"))
    joined = local.join(carry.hint("merge"), part, "left")
    if how == "sum":
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, combined).drop("_bucket", "_value", "_local", "_carry")


def running_count(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  name: str = "units_so_far") -> DataFrame:
    """Add ``name``: rows of the same key at or before each row in ``order``.

    The rows are stored first, since they are read twice.
    """
    out = running_aggregate(materialize(df), keys, [F.col(c) for c in order], bucket, F.lit(1).cast("bigint"), "sum", name)
    return out.withColumn(name, F.col(name).cast("bigint"))


def color_units_running(lines: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    out = running_count(lines.select(*LINE_ORDER, "color"), ["color"], LINE_ORDER, time_bucket(F.col("sale_ts"), bucket_seconds))
    return out.select("topic_partition", "msg_offset", "item_pos", "sale_ts", "color", "units_so_far")


def product_units_running(lines: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    keys = ["brand", "model", "product_class"]
    out = running_count(lines.select(*LINE_ORDER, *keys), keys, LINE_ORDER,
                        time_bucket(F.col("sale_ts"), bucket_seconds))
    return out.select("topic_partition", "msg_offset", "item_pos", "sale_ts", "brand", "model",
                      "product_class", "units_so_far")
