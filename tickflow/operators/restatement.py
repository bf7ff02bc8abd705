"""Hourly totals that late tickets have changed since their hour closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timefmt import hour_start, shift_seconds
from tickflow.operators.kpis import HOUR, from_cents, to_cents

ALLOWANCE_SECONDS = 600  # an hour closes this long after its end


def is_late(allowance_seconds: int = ALLOWANCE_SECONDS) -> Column:
    """Whether a line's message arrived after the hour of its sale had closed."""
    return F.col("arrival_ts") >= shift_seconds(hour_start(F.col("sale_ts")), HOUR + allowance_seconds)


def late_hour_totals(lines: DataFrame, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """Per brand and per country, the hours with late lines: ``source, hour, name``, counts, and revenue before and after.

    Lines are added up once per hour, brand and country; both groupings start from those sums.
    """
    late, cents = is_late(allowance_seconds), to_cents(F.col("price"))
    sums = lines.groupBy(hour_start(F.col("sale_ts")).alias("hour"), "brand", "country").agg(
        F.count("*").alias("lines"), F.count_if(late).alias("late_lines"), F.sum(F.when(~late, cents)).alias("at_close"),
        F.sum(cents).alias("revenue"))
    names = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("name")) for c in ("brand", "country")])
    totals = sums.select("*", F.inline(names)).groupBy("source", "hour", "name").agg(
        *[F.sum(c).alias(c) for c in ("lines", "late_lines", "at_close", "revenue")])
    return totals.where("late_lines > 0").select(
        "source", "hour", "name", "lines", "late_lines", from_cents(F.col("at_close")).alias("revenue_at_close"),
        from_cents(F.col("revenue")).alias("revenue"))


def changed_rows(stored: DataFrame, right: DataFrame, late: DataFrame, name: str) -> DataFrame:
    """The rows of ``right`` that belong to late groups and that ``stored`` lacks or holds with other values."""
    of_late = right.join(late.where(F.col("source") == name).select("hour", F.col("name").alias(name)), ["hour", name], "left_semi")
    return of_late.select(right.columns).exceptAll(stored.select(right.columns))
