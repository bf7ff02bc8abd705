"""The store/product lookup hash and its timed edits, as typed dimension tables.

The hash is a dump of ``(hkey, field, value)`` rows in one key space shared by
stores and products. A store is a key carrying any store field, a product a key
carrying any product field; keys such as ``export:meta`` are neither. Values
are kept exactly as stored: no trimming and no case change.

A key and field never hold two different values. The dimension builders check
that inside the same aggregation that pivots the fields, and fail the job with
``raise_error`` when it does not hold, so the check costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import dot_decimal_to_money, is_dot_decimal
from tickflow.schemas import LOOKUP_HASH_SCHEMA, LOOKUP_UPDATES_SCHEMA, PRODUCT_FIELDS, STORE_FIELDS

STORE_KIND = "store"
PRODUCT_KIND = "product"


def read_lookup_hash(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_HASH_SCHEMA).parquet(path)


def read_lookup_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_UPDATES_SCHEMA).parquet(path)


def _single_value(field: str) -> Column:
    """The one value of ``field`` for the grouped key; fails the job on two values."""
    v = F.when(F.col("field") == field, F.col("value"))
    lo, hi = F.min(v), F.max(v)
    return F.when(lo != hi, F.raise_error(F.concat(
        F.lit(f"lookup hash holds two values for field {field} of key "), F.first("hkey")))).otherwise(lo)


def pivot_fields(hash_rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per key with one column per field (renamed), null when missing.

    Keys carrying none of ``fields`` are dropped. One shuffle on ``hkey``;
    identical repeated rows collapse in the same aggregation.
    """
    rows = hash_rows.filter(F.col("field").isin(*fields.keys()))
    return rows.groupBy("hkey").agg(*[_single_value(f).alias(c) for f, c in fields.items()])


def store_dimension(hash_rows: DataFrame) -> DataFrame:
    """Typed store table: ``store_id`` (the key text), five attributes, ``complete``."""
    stores = pivot_fields(hash_rows, STORE_FIELDS).withColumnRenamed("hkey", "store_id")
    complete = F.lit(True)
    for c in STORE_FIELDS.values():
        complete = complete & F.col(c).isNotNull()
    return stores.withColumn("complete", complete)


def product_dimension(hash_rows: DataFrame) -> DataFrame:
    """Typed product table: ``product_id`` (the key text), profit as money, five attributes, ``complete``.

    ``profit`` is ``ben`` read as a dot-decimal number rounded half up to cents;
    a decimal comma or an empty value gives null and makes the product incomplete.
    """
    fields = dict(PRODUCT_FIELDS)
    fields["ben"] = "ben_text"
    products = pivot_fields(hash_rows, fields).withColumnRenamed("hkey", "product_id")
    complete = F.col("profit").isNotNull()
    for c in PRODUCT_FIELDS.values():
        if c != "profit":
            complete = complete & F.col(c).isNotNull()
    return (products.withColumn("profit", dot_decimal_to_money(F.col("ben_text")))
            .select("product_id", "profit", "color", "size_label", "product_name", "model",
                    "product_class")
            .withColumn("complete", complete))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Timed edits with repeated deliveries (identical rows with the same ``update_seq``) collapsed."""
    return updates.distinct()


def hash_as_of(hash_rows: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """The hash as it stood at ``as_of``: the dump with every edit up to then applied.

    For each key and field the edit with the largest ``update_seq`` at or before
    ``as_of`` wins; a null value removes the field. Keys and fields never edited
    keep the dump value. ``as_of=None`` applies every edit.
    """
    edits = distinct_updates(updates)
    if as_of is not None:
        edits = edits.filter(F.col("update_ts") <= F.lit(as_of).cast("timestamp"))
    last_edit = (edits.groupBy("hkey", "field")
                 .agg(F.max_by("value", "update_seq").alias("edit_value"),
                      F.max("update_seq").alias("edit_seq")))
    dump = hash_rows.select("hkey", "field", "value").distinct()
    merged = dump.join(last_edit, ["hkey", "field"], "full_outer")
    value = F.when(F.col("edit_seq").isNotNull(), F.col("edit_value")).otherwise(F.col("value"))
    return (merged.select("hkey", "field", value.alias("value"))
            .filter(F.col("value").isNotNull()))


def stores_as_of(hash_rows: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    return store_dimension(hash_as_of(hash_rows, updates, as_of))


def products_as_of(hash_rows: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    return product_dimension(hash_as_of(hash_rows, updates, as_of))


def change_history(hash_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of every field value: ``hkey, field, value, valid_from, valid_to``.

    Dump values hold from the start of time (``valid_from`` null); each edit sets
    or removes the field from its ``update_ts``. An edit that repeats the value
    already held starts no new period, removed periods give no row, the job fails if
    the dump holds two values for one field, and
    ``valid_to`` (exclusive) is null while a value is current.
    """
    lowest, highest = F.min("value"), F.max("value")
    value = F.when(lowest != highest, F.raise_error(F.concat(
        F.lit("lookup hash holds two values for field "), F.col("field"), F.lit(" of key "), F.col("hkey")))).otherwise(lowest)
    dump = (hash_rows.groupBy("hkey", "field").agg(value.alias("value"))
            .select("hkey", "field", "value", F.lit(None).cast("timestamp").alias("ts"),
                    F.lit(None).cast("bigint").alias("seq")))
    edits = distinct_updates(updates).select(
        "hkey", "field", "value", F.col("update_ts").alias("ts"), F.col("update_seq").alias("seq"))
    events = dump.unionByName(edits)
    # Dump rows sort first: nulls first in ascending order.
    by_key = Window.partitionBy("hkey", "field").orderBy(F.col("seq").asc_nulls_first())
    changes = (events.withColumn("prev", F.lag("value").over(by_key))
               .withColumn("first", F.row_number().over(by_key) == 1)
               .filter(F.col("first") | ~F.col("value").eqNullSafe(F.col("prev"))))
    return (changes.withColumn("valid_to", F.lead("ts").over(by_key))
            .filter(F.col("value").isNotNull())
            .select("hkey", "field", "value", F.col("ts").alias("valid_from"), "valid_to"))


def record_versions(hash_rows: DataFrame, updates: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Whole-record versions of every key carrying ``fields``, with validity intervals.

    One row per key and period in which none of its fields changes:
    ``hkey, valid_from, valid_to`` (null bounds are open) and one column per
    field. Built from :func:`change_history`; the result grows with the number
    of edits, not with the ticket feed.
    """
    hist = change_history(hash_rows, updates).filter(F.col("field").isin(*fields.keys()))
    edit_times = (distinct_updates(updates).filter(F.col("field").isin(*fields.keys()))
                  .select("hkey", F.col("update_ts").alias("valid_from")))
    starts = (hist.select("hkey").distinct().withColumn("valid_from", F.lit(None).cast("timestamp"))
              .unionByName(edit_times).distinct())
    by_key = Window.partitionBy("hkey").orderBy(F.col("valid_from").asc_nulls_first())
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(by_key))
    # Each period asks every field for its value at the period's start: the
    # field's latest history period starting no later, if it has not ended.
    # Edits are ordered in time, so a field's history periods do not overlap;
    # an ordered window finds that period without pairing periods with history.
    asks = periods.select("hkey", "valid_from", "valid_to",
                          F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"),
                          F.lit(None).cast("string").alias("value"), F.lit(None).cast("timestamp").alias("ends"),
                          F.lit(1).alias("_ask"))
    known = hist.select("hkey", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "field", "value",
                        F.col("valid_to").alias("ends"), F.lit(0).alias("_ask"))
    in_time = (Window.partitionBy("hkey", "field")
               .orderBy(F.col("valid_from").asc_nulls_first(), "_ask", F.col("ends").asc_nulls_last(), "value")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("_ask") == 0, F.struct("value", "ends")), ignorenulls=True).over(in_time)
    answered = (asks.unionByName(known).withColumn("_latest", latest).filter(F.col("_ask") == 1)
                .withColumn("value", F.when(F.col("_latest.ends").isNull()
                                            | F.col("valid_from").isNull()
                                            | (F.col("_latest.ends") > F.col("valid_from")),
                                            F.col("_latest.value"))))
    return (answered.groupBy("hkey", "valid_from", "valid_to")
            .agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(c) for f, c in fields.items()]))


def dimension_issues(hash_rows: DataFrame) -> DataFrame:
    """Defects that make enrichment reject lines: ``hkey, kind, issue``.

    ``missing_<field>`` for each store or product field a key lacks,
    ``bad_profit`` for a ``ben`` that is not a dot-decimal number, and
    ``untrimmed_<field>`` for values with leading or trailing white space.
    """
    def issues_of(fields: dict[str, str], kind: str) -> DataFrame:
        piv = pivot_fields(hash_rows, {f: f for f in fields})
        checks = []
        for f in fields:
            checks.append(F.when(F.col(f).isNull(), F.lit(f"missing_{f}")))
            checks.append(F.when(F.col(f).rlike(r"^\s|\s$"), F.lit(f"untrimmed_{f}")))
            if f == "ben":
                checks.append(F.when(F.col(f).isNotNull() & ~is_dot_decimal(F.col(f)), F.lit("bad_profit")))
        return (piv.select("hkey", F.explode(F.array_compact(F.array(*checks))).alias("issue"))
                .select("hkey", F.lit(kind).alias("kind"), "issue"))

    return issues_of(STORE_FIELDS, STORE_KIND).unionByName(issues_of(PRODUCT_FIELDS, PRODUCT_KIND))
