"""Values of the lookup hash that are spelled in several ways.

A brand written once as ``ACME`` and once as ``Acme `` splits every KPI that groups
by it. Two values of a field are spellings of one thing if they agree in lower
case without outer white space. The spelling of most keys is preferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.enrich import bounded_broadcast
from tickflow.schemas import MONEY, PRODUCT_FIELDS, STORE_FIELDS

# Fields whose values name groups of stores or products; profit and product names do not.
FIELDS = {field: column for field, column in (STORE_FIELDS | PRODUCT_FIELDS).items() if field not in ("ben", "nombre")}


def odd_spellings(hash_rows: DataFrame) -> DataFrame:
    """Every value that is not the preferred spelling: ``field, value, preferred, keys``."""
    counted = hash_rows.where(F.col("field").isin(*FIELDS) & F.col("value").isNotNull()).distinct().groupBy("field", "value").agg(
        F.count("*").alias("keys"))
    plain = F.lower(F.regexp_replace("value", r"(?U)\A\s+|\s+\z", "")).alias("plain")
    named = counted.select("*", plain)
    preferred = named.groupBy("field", "plain").agg(F.min_by("value", F.struct(-F.col("keys"), "value")).alias("preferred"))
    return named.join(preferred, ["field", "plain"]).where("value <> preferred").select("field", "value", "preferred", "keys")


def sales_by_spelling(spellings: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds ``lines`` and ``revenue``: the sale lines that carry exactly the odd spelling in the field's column."""
    carried = lines.select("price", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in FIELDS.items()])))
    sales = (carried.join(bounded_broadcast(spellings.select("field", "value")), ["field", "value"])
             .groupBy("field", "value").agg(F.count("*").alias("lines"), F.sum("price").alias("revenue")))
    return spellings.join(sales, ["field", "value"], "left").select(
        "field", "value", "preferred", "keys", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def conformed_hash(hash_rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """The lookup hash with every odd spelling replaced by the preferred one."""
    right = bounded_broadcast(spellings.select("field", "value", "preferred"))
    return hash_rows.distinct().join(right, ["field", "value"], "left").select(
        "hkey", "field", F.coalesce("preferred", "value").alias("value"))
