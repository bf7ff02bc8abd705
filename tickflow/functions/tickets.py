"""Reading the five ticket fields from a message's JSON text.

The text is parsed once into a VARIANT (JVM-side, no Python), then each field
is looked up by its case-sensitive name and checked for its JSON kind:

- ``id_Transaccion``, ``id_Tienda`` and ``fecha`` must be JSON integers or
  strings of an optional minus sign and digits; fractions and other text fail.
- ``metodoPago`` must be a JSON string and is kept exactly.
- ``Prendas`` must be an array; string elements give their text, any other
  element its JSON text. ``items_quoted`` tells which elements were strings.

The status of a message is the first failing check: ``malformed_json`` (null,
empty or not a JSON object), ``missing_field`` (a field absent or JSON null),
``bad_field`` (a field of the wrong kind). Other fields are ignored.

Most tickets are plain: the five fields, each once, without escapes. One regular
expression takes those apart, many times faster than a VARIANT; every other text is
parsed in full. Both ways give the same fields.

The fields leave the parse through a generator, which filters do not pass, so
every plan parses a message and checks its fields once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import INTEGER_TEXT

INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Seconds that still make a valid timestamp (years 0001 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_FIELD = "bad_field"

# JSON field name -> short name of its temporary columns.
_FIELDS = {"id_Transaccion": "tid", "id_Tienda": "sid", "fecha": "fecha", "metodoPago": "pay", "Prendas": "items"}
_INTEGER_FIELDS = ("tid", "sid", "fecha")

_SPACE = r"[ \t\r\n]*+"
_TEXT = r'[^"\\\x00-\x1f]*+'
# At most 18 digits, which always fit 64 bits.
_INTEGER = r'(?:(-?(?:0|[1-9][0-9]{0,17}+))|"(-?[0-9]{1,18}+)")'
# Between two elements of a basket.
_NEXT_ITEM = rf'"{_SPACE},{_SPACE}"'
_PLAIN_FIELDS = "|".join([
    *[rf'"{name}"{_SPACE}:{_SPACE}{_INTEGER}' for name, short in _FIELDS.items() if short in _INTEGER_FIELDS],
    rf'"metodoPago"{_SPACE}:{_SPACE}("{_TEXT})"',
    rf'"Prendas"{_SPACE}:{_SPACE}\[{_SPACE}("{_TEXT}(?:{_NEXT_ITEM}{_TEXT})*+)"{_SPACE}\]'])
# Five fields; a comma is followed by the next one.
_PLAIN_TICKET = rf'\A{_SPACE}\{{(?:{_SPACE}(?:{_PLAIN_FIELDS}){_SPACE}(?:,(?={_SPACE}")|(?=\}}))){{5}}\}}{_SPACE}\z'
_MARK = "\x01"  # never part of a plain ticket


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _element(e: Column) -> Column:
    quoted = _kind(e) == "STRING"
    return F.struct(F.when(quoted, F.try_variant_get(e, "$", "string")).otherwise(F.to_json(e)).alias("text"),
                    quoted.alias("quoted"))


def _plain_parts(value: Column) -> Column:
    """The texts of the five fields of a plain ticket in the order of ``_FIELDS``; null for any other text.

    Payment method and items keep their first quote, so a part is empty only if its field is missing.
    """
    parts = F.split(F.regexp_replace(value, _PLAIN_TICKET, _MARK.join(["$1$2", "$3$4", "$5$6", "$7", "$8"])), _MARK)
    return F.when(~F.contains(value, F.lit(_MARK)), parts)


def parse_ticket_frame(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ticket_id, store_id, sale_ts, payment_method, items, items_quoted, status`` to each message.

    Fields are null when absent, JSON null or of the wrong kind, and all of them
    are null for malformed JSON. ``status`` is null for a valid ticket.
    """
    # The parser ignores what follows the first value. As the first of two array elements, the text has to be
    # exactly one value. A text that closes the array itself can't end it with the digest of the whole text.
    staged = messages.select("*", _plain_parts(F.col(value)).alias("_parts"))
    is_plain = (F.size("_parts") == len(_FIELDS)) & ~F.array_contains("_parts", "")
    staged = staged.withColumn("_plain", F.coalesce(is_plain, F.lit(False)))
    staged = staged.withColumn("_other", F.when(~F.col("_plain"), F.col(value)))
    digest = F.md5("_other")
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("_other"), F.lit(',"'), digest, F.lit('"]')))
    staged = staged.select("*", doc.alias("_doc"))
    staged = staged.withColumn("_is_object", F.col("_plain") | F.coalesce(
        F.col("_other").rlike(r"^\s*\{") & (F.try_variant_get("_doc", "$[1]", "string") == digest)
        & (F.size(F.try_variant_get("_doc", "$", "array<variant>")) == 2), F.lit(False)))
    staged = staged.select(
        "*", *[F.try_variant_get(F.col("_doc"), f"$[0].{name}", "variant").alias(f"_v_{short}")
               for name, short in _FIELDS.items()])
    staged = staged.select(
        "*", *[_kind(F.col(f"_v_{short}")).alias(f"_k_{short}") for short in _FIELDS.values()],
        *[F.try_variant_get(F.col(f"_v_{short}"), "$", "string").alias(f"_s_{short}") for short in _INTEGER_FIELDS])

    def part(short: str) -> Column:
        return F.get("_parts", F.lit(list(_FIELDS.values()).index(short)))

    def integer(short: str) -> Column:
        kind, text = F.col(f"_k_{short}"), F.col(f"_s_{short}")
        return (F.when(F.col("_plain"), part(short).try_cast("bigint"))
                .when(kind.isin(*INTEGRAL_KINDS), text.try_cast("bigint"))
                .when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")))

    staged = staged.select(
        "*", integer("tid").alias("_tid"), integer("sid").alias("_sid"), integer("fecha").alias("_fecha"),
        F.when(F.col("_plain"), F.substr(part("pay"), F.lit(2)))
        .when(F.col("_k_pay") == "STRING", F.try_variant_get(F.col("_v_pay"), "$", "string")).alias("_pay"),
        F.when(F.col("_plain"), F.split(F.substr(part("items"), F.lit(2)), _NEXT_ITEM, -1)).alias("_plain_items"),
        F.when(F.col("_k_items").startswith("ARRAY"),
               F.transform(F.try_variant_get(F.col("_v_items"), "$", "array<variant>"), _element))
        .alias("_items"))

    fecha_ok = F.coalesce(F.col("_fecha").between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.lit(False))
    items = F.coalesce("_plain_items", "_items.text")
    all_quoted = F.when(F.col("_plain"), F.array_repeat(F.lit(True), F.size("_plain_items")))
    present = F.lit(True)
    for short in _FIELDS.values():
        present = present & F.coalesce(F.col(f"_k_{short}") != "VOID", F.lit(False))
    valid = (F.col("_tid").isNotNull() & F.col("_sid").isNotNull() & fecha_ok & F.col("_pay").isNotNull()
             & items.isNotNull())
    status = (F.when(~F.col("_is_object"), F.lit(MALFORMED_JSON))
              .when(~F.col("_plain") & ~present, F.lit(MISSING_FIELD))
              .when(~valid, F.lit(BAD_FIELD)))

    def keep(c: Column) -> Column:
        return F.when(F.col("_is_object"), c)

    fields = F.struct(
        keep(F.col("_tid")).alias("ticket_id"),
        keep(F.col("_sid")).alias("store_id"),
        keep(F.when(fecha_ok, F.timestamp_seconds(F.col("_fecha")))).alias("sale_ts"),
        keep(F.col("_pay")).alias("payment_method"),
        keep(items).alias("items"),
        keep(F.coalesce(all_quoted, "_items.quoted")).alias("items_quoted"),
        status.alias("status"))
    # A generator keeps later filters from being merged into the steps above, which would repeat them.
    return staged.select(*messages.columns, F.inline(F.array(fields)))
