"""From accepted tickets to enriched sale lines, with a quarantine of what cannot be used.

Tickets take their store's five attributes (by the store id written as decimal
text); each basket item becomes a line with its product's six attributes (by
the product text exactly as written). Both dimensions are small and bounded by
the lookup hash, so they are broadcast after a row-count check and the whole
enrichment runs without a shuffle.

A message is rejected with the first reason that applies: ``malformed_json``,
``missing_field``, ``bad_field`` (from parsing), ``unknown_store``,
``incomplete_dimension``. Items of accepted messages are rejected with
``bad_item``, ``unknown_product`` or ``incomplete_dimension``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import dot_decimal_to_money
from tickflow.functions.timefmt import MICROS
from tickflow.operators.ingest import parse_tickets
from tickflow.session import materialize
from tickflow.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS, SALE_LINE_COLUMNS, STORE_COLUMNS, STORE_FIELDS
from tickflow.sources.lookup import product_dimension, record_versions, store_dimension

UNKNOWN_STORE = "unknown_store"
UNKNOWN_PRODUCT = "unknown_product"
INCOMPLETE_DIMENSION = "incomplete_dimension"
BAD_ITEM = "bad_item"

# Largest dimension that is broadcast; larger ones fall back to a shuffle join.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


# Versioned dimensions are replicated into day buckets, so a line is checked
# only against the versions of its key that overlap its day.
VERSION_BUCKET_SECONDS = 86400
ALWAYS_BUCKET = -(1 << 62)  # the one version of a key never edited
BEFORE_BUCKET = ALWAYS_BUCKET + 1  # before a key's first edit
AFTER_BUCKET = 1 << 62  # after a key's last edit


def _bucket_of_micros(micros: Column) -> Column:
    return F.floor(micros / F.lit(VERSION_BUCKET_SECONDS * MICROS)).cast("bigint")


def bucket_versions(versions: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Versions (``valid_from``/``valid_to``, null = open) with ``_vb``, one row per
    bucket they overlap, and each edited key's span of buckets.

    Buckets run over the key's own edit span only; the open-ended versions also
    take a bucket standing for all time before or after it, and keys never
    edited take one bucket for all time. Rows per key are at most its versions
    plus the days of its span, never a function of the ticket feed.
    """
    edges = versions.select(key, F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("_edge"))
    edge_bucket = _bucket_of_micros(F.unix_micros("_edge"))
    spans = edges.groupBy(key).agg(F.min(edge_bucket).alias("_first_bucket"),
                                   F.max(edge_bucket).alias("_last_bucket"))
    lo = F.coalesce(_bucket_of_micros(F.unix_micros("valid_from")), F.col("_first_bucket"))
    hi = F.coalesce(_bucket_of_micros(F.unix_micros("valid_to") - F.lit(1)), F.col("_last_bucket"))
    none = F.array().cast("array<bigint>")
    buckets = F.when(F.col("_first_bucket").isNull(), F.array(F.lit(ALWAYS_BUCKET))).otherwise(F.concat(
        F.when(lo <= hi, F.sequence(lo, hi)).otherwise(none),
        F.when(F.col("valid_from").isNull(), F.array(F.lit(BEFORE_BUCKET))).otherwise(none),
        F.when(F.col("valid_to").isNull(), F.array(F.lit(AFTER_BUCKET))).otherwise(none)))
    bucketed = (versions.join(spans, key, "left")
                .select(*versions.columns, F.explode(buckets).alias("_vb")))
    return bucketed, spans


def with_version_bucket(df: DataFrame, key_col: str, spans: DataFrame, span_key: str, ts_col: str) -> DataFrame:
    """Add ``_vb``: the bucket of ``ts_col`` within the edit span of the row's key."""
    s = spans.withColumnRenamed(span_key, "_span_key")
    joined = df.join(s, F.col(key_col) == F.col("_span_key"), "left")
    b = _bucket_of_micros(F.unix_micros(ts_col))
    vb = (F.when(F.col("_first_bucket").isNull(), F.lit(ALWAYS_BUCKET))
          .when(b < F.col("_first_bucket"), F.lit(BEFORE_BUCKET))
          .when(b > F.col("_last_bucket"), F.lit(AFTER_BUCKET))
          .otherwise(b))
    return joined.withColumn("_vb", vb).drop("_span_key", "_first_bucket", "_last_bucket")


def dimension_sizes(hash_rows: DataFrame) -> tuple[int, int]:
    """Number of store keys and of product keys in the hash, counted in one job."""
    store = F.when(F.col("field").isin(*STORE_FIELDS.keys()), F.col("hkey"))
    product = F.when(F.col("field").isin(*PRODUCT_FIELDS.keys()), F.col("hkey"))
    row = hash_rows.agg(F.count_distinct(store).alias("s"), F.count_distinct(product).alias("p")).first()
    return int(row["s"]), int(row["p"])


@dataclass
class Dimensions:
    """Store and product tables used for enrichment.

    ``stores``: ``store_key`` plus the five store attributes and ``store_complete``.
    ``products``: ``product_key`` plus profit, the five attributes and ``product_complete``.
    With ``versioned`` set, both also carry ``valid_from``/``valid_to`` and a
    message uses the version valid at its arrival time; versions are then
    replicated into day buckets (``_vb``, :func:`bucket_versions`) and the
    ``*_spans`` tables place each line in its key's buckets.
    """

    stores: DataFrame
    products: DataFrame
    versioned: bool = False
    store_spans: DataFrame | None = None
    product_spans: DataFrame | None = None

    @classmethod
    def from_hash(cls, hash_rows: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> "Dimensions":
        stores = store_dimension(hash_rows).select(
            F.col("store_id").alias("store_key"), *STORE_COLUMNS, F.col("complete").alias("store_complete"))
        products = product_dimension(hash_rows).select(
            F.col("product_id").alias("product_key"), *PRODUCT_COLUMNS,
            F.col("complete").alias("product_complete"))
        n_stores, n_products = dimension_sizes(hash_rows)
        return cls(F.broadcast(stores) if n_stores <= max_broadcast_rows else stores,
                   F.broadcast(products) if n_products <= max_broadcast_rows else products)

    @classmethod
    def from_hash_with_edits(cls, hash_rows: DataFrame, updates: DataFrame,
                             max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> "Dimensions":
        """Versioned dimensions: each message sees the hash as of its arrival."""
        sv = record_versions(hash_rows, updates, STORE_FIELDS)
        known = F.lit(False)
        complete = F.lit(True)
        for c in STORE_COLUMNS:
            known = known | F.col(c).isNotNull()
            complete = complete & F.col(c).isNotNull()
        stores = sv.filter(known).select(
            F.col("hkey").alias("store_key"), "valid_from", "valid_to", *STORE_COLUMNS,
            complete.alias("store_complete"))
        pf = dict(PRODUCT_FIELDS)
        pf["ben"] = "ben_text"
        pv = record_versions(hash_rows, updates, pf)
        known = F.lit(False)
        complete = F.lit(True)
        for c in pf.values():
            known = known | F.col(c).isNotNull()
            complete = complete & F.col(c).isNotNull()
        profit = dot_decimal_to_money(F.col("ben_text"))
        products = pv.filter(known).select(
            F.col("hkey").alias("product_key"), "valid_from", "valid_to", profit.alias("profit"),
            *[c for c in PRODUCT_COLUMNS if c != "profit"],
            (complete & profit.isNotNull()).alias("product_complete"))
        # Each versioned table feeds its buckets, its spans and their size checks:
        # materialised once so the edit history is folded once.
        stores, store_spans = bucket_versions(materialize(stores), "store_key")
        products, product_spans = bucket_versions(materialize(products), "product_key")
        return cls(bounded_broadcast(stores, max_broadcast_rows), bounded_broadcast(products, max_broadcast_rows),
                   versioned=True, store_spans=bounded_broadcast(store_spans, max_broadcast_rows),
                   product_spans=bounded_broadcast(product_spans, max_broadcast_rows))


def _valid_at(dim_alias: str, ts: Column) -> Column:
    lo = F.col(f"{dim_alias}.valid_from")
    hi = F.col(f"{dim_alias}.valid_to")
    return (lo.isNull() | (lo <= ts)) & (hi.isNull() | (ts < hi))


def join_stores(tickets: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach the store attributes to every ticket; unknown stores keep nulls.

    Adds ``store_known`` and ``store_complete``. The store is the key equal to
    ``store_id`` written as decimal text. Many-to-one: rows never multiply.
    """
    t = tickets.withColumn("store_key", F.col("store_id").cast("string"))
    keep = t.columns
    if dims.versioned:
        t = with_version_bucket(t, "store_key", dims.store_spans, "store_key", "arrival_ts")
    t = t.alias("t")
    s = dims.stores.withColumn("store_known", F.lit(True)).alias("s")
    cond = F.col("t.store_key") == F.col("s.store_key")
    if dims.versioned:
        cond = cond & (F.col("t._vb") == F.col("s._vb")) & _valid_at("s", F.col("t.arrival_ts"))
    joined = t.join(s, cond, "left")
    return joined.select(*[F.col(f"t.{c}") for c in keep], *[F.col(f"s.{c}") for c in STORE_COLUMNS],
                         F.coalesce(F.col("s.store_known"), F.lit(False)).alias("store_known"),
                         F.coalesce(F.col("s.store_complete"), F.lit(False)).alias("store_complete"))


def explode_items(tickets: DataFrame) -> DataFrame:
    """One row per basket element, keeping order and repeats; empty baskets give none.

    Adds ``item_pos`` (zero-based), ``token`` (the element text), ``product_id``
    (text before the first ``:``), ``price_text`` (text between the first
    and second ``:``, null when there is no ``:``) and ``basket_size``. Parsed
    messages also give ``item_quoted``: whether the element was a JSON string.
    """
    sized = tickets.withColumn("basket_size", F.size("items"))
    exploded = sized.select("*", F.posexplode("items").alias("item_pos", "token"))
    if "items_quoted" in tickets.columns:
        exploded = exploded.withColumn("item_quoted", F.get("items_quoted", F.col("item_pos")))
    exploded = exploded.drop("items", "items_quoted")
    return (exploded.withColumn("product_id", F.substring_index("token", ":", 1))
            .withColumn("price_text", F.get(F.split("token", ":"), 1)))


def join_products(items: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach the product attributes to every item by exact product text.

    Adds ``product_known`` and ``product_complete``; unknown products keep nulls.
    """
    i = items
    keep = i.columns
    if dims.versioned:
        i = with_version_bucket(i, "product_id", dims.product_spans, "product_key", "arrival_ts")
    i = i.alias("i")
    p = dims.products.withColumn("product_known", F.lit(True)).alias("p")
    cond = F.col("i.product_id") == F.col("p.product_key")
    if dims.versioned:
        cond = cond & (F.col("i._vb") == F.col("p._vb")) & _valid_at("p", F.col("i.arrival_ts"))
    joined = i.join(p, cond, "left")
    return joined.select(*[F.col(f"i.{c}") for c in keep], *[F.col(f"p.{c}") for c in PRODUCT_COLUMNS],
                         F.coalesce(F.col("p.product_known"), F.lit(False)).alias("product_known"),
                         F.coalesce(F.col("p.product_complete"), F.lit(False)).alias("product_complete"))


def message_reason(parsed_with_store: DataFrame) -> Column:
    return (F.when(F.col("status").isNotNull(), F.col("status"))
            .when(~F.col("store_known"), F.lit(UNKNOWN_STORE))
            .when(~F.col("store_complete"), F.lit(INCOMPLETE_DIMENSION)))


def item_reason() -> Column:
    price = dot_decimal_to_money(F.col("price_text"))
    return (F.when(price.isNull() | ~F.col("item_quoted"), F.lit(BAD_ITEM))
            .when(~F.col("product_known"), F.lit(UNKNOWN_PRODUCT))
            .when(~F.col("product_complete"), F.lit(INCOMPLETE_DIMENSION)))


def classify_parsed(parsed: DataFrame, dims: Dimensions) -> DataFrame:
    """Parsed messages with their store attributes and ``reason`` (null if accepted)."""
    with_store = join_stores(parsed, dims)
    return with_store.withColumn("reason", message_reason(with_store))


def classify_messages(messages: DataFrame, dims: Dimensions) -> DataFrame:
    """Every distinct message parsed, with its store attributes and ``reason`` (null if accepted)."""
    return classify_parsed(parse_tickets(messages), dims)


def without_used_texts(classified: DataFrame) -> DataFrame:
    """Classified messages to be cached: only rejected ones keep their text, for the quarantine."""
    return classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def classify_items(classified: DataFrame, dims: Dimensions) -> DataFrame:
    """Every item of an accepted message, with product attributes, price and ``item_reason``."""
    accepted = classified.filter(F.col("reason").isNull())
    items = join_products(explode_items(accepted), dims)
    return (items.withColumn("price", dot_decimal_to_money(F.col("price_text")))
            .withColumn("item_reason", item_reason()))


def line_id() -> Column:
    """Ten times the ticket id plus the item's position; null where that leaves 64 bits."""
    return F.try_add(F.try_multiply(F.col("ticket_id"), F.lit(10)), F.col("item_pos").cast("bigint"))


def lines_from_items(items: DataFrame) -> DataFrame:
    """The usable items as sale lines in the fact-table layout."""
    good = items.filter(F.col("item_reason").isNull())
    return good.withColumn("line_id", line_id()).select(*SALE_LINE_COLUMNS)


def enrich_sale_lines(messages: DataFrame, dims: Dimensions) -> DataFrame:
    """Enriched sale lines of distinct messages: one row per usable basket item."""
    return lines_from_items(classify_items(classify_messages(messages, dims), dims))


def rejected_from(classified: DataFrame, items: DataFrame) -> DataFrame:
    """Message and item rejects: ``topic_partition, msg_offset, item_pos, arrival_ts, reason, payload``."""
    msg = classified.filter(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", F.lit(None).cast("int").alias("item_pos"), "arrival_ts",
        "reason", F.col("value").alias("payload"))
    itm = items.filter(F.col("item_reason").isNotNull()).select(
        "topic_partition", "msg_offset", "item_pos", "arrival_ts",
        F.col("item_reason").alias("reason"), F.col("token").alias("payload"))
    return msg.unionByName(itm)


def rejected_records(messages: DataFrame, dims: Dimensions) -> DataFrame:
    classified = classify_messages(messages, dims)
    return rejected_from(classified, classify_items(classified, dims))
