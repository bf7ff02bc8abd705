"""Daily unit forecasts for restocking, from what was known when each day began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 28   # days before a forecast that it learns from
HALF_LIFE_DAYS = 7  # a day this much older counts half
GROUP = ["brand", "product_class", "model"]


def _utc_date(column: str):
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(column)))


def _weighted(known: DataFrame, days: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """``amount`` of each sales day, added up by age for every later day that knew of it (``known_from``)."""
    later = F.sequence(F.greatest("known_from", F.date_add("sold", 1)), F.date_add("sold", HISTORY_DAYS))
    reaches = known.where(F.col("known_from") <= F.date_add("sold", HISTORY_DAYS)).select("*", F.explode(later).alias("day"))
    weight = F.pow(F.lit(0.5), F.datediff("day", "sold") / HALF_LIFE_DAYS)
    return reaches.join(F.broadcast(days), "day").groupBy("day", *keys).agg(F.sum(F.col(amount) * weight).alias(amount))


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Expected units of every product group and brand for each day with sales and the day after the last.

    The forecast is the mean of the group's units over the four weeks before, where
    recent days count more. It uses only lines whose message had arrived when the day
    began; a group appears from the first day that knew of it. ``units`` is what was
    sold in the end, null for the day after the last. Lines are added up by day
    first, so all later steps work on a row per group and day.
    """
    daily = lines.groupBy(*GROUP, _utc_date("sale_ts").alias("sold"), F.date_add(_utc_date("arrival_ts"), 1).alias("known_from")).agg(
        F.count("*").alias("n"))
    last = daily.agg(F.max("sold").alias("last"))
    # At most one row for each day of the calendar.
    days = daily.select(F.col("sold").alias("day")).unionByName(last.where("last is not null").select(F.date_add("last", 1).alias("day"))).distinct()
    groups = daily.groupBy(*GROUP).agg(F.min("known_from").alias("first"))
    rows = groups.join(F.broadcast(days), F.col("day") >= F.col("first")).drop("first")
    sold = daily.groupBy(*GROUP, F.col("sold").alias("day")).agg(F.sum("n").alias("units"))
    units = _weighted(daily, days, GROUP, "n")
    weights = _weighted(daily.groupBy("sold").agg(F.min("known_from").alias("known_from"), F.lit(1).alias("weight")), days, [], "weight")
    expected = F.coalesce(F.col("n") / F.col("weight"), F.lit(0.0))
    is_next = F.col("day") > F.col("last")
    return (rows.join(sold, [*GROUP, "day"], "left").join(units, [*GROUP, "day"], "left")
            .join(F.broadcast(weights), "day", "left").join(F.broadcast(last))
            .select("day", *GROUP, F.when(~is_next, F.coalesce("units", F.lit(0))).alias("units"), expected.alias("forecast")))
