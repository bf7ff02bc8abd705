"""Declared schemas of the input tables and the names used throughout.

Every source is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

MONEY = DecimalType(18, 2)

# Raw ticket messages as the broker delivers them.
FEED_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("value", StringType()),
])

# One row per (key, field) of the lookup hash.
LOOKUP_HASH_SCHEMA = StructType([
    StructField("hkey", StringType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
])

# Timed edits to the lookup hash; a null value removes the field.
LOOKUP_UPDATES_SCHEMA = StructType([
    StructField("update_seq", LongType()),
    StructField("update_ts", TimestampType()),
    StructField("hkey", StringType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
])

# Change log against keyed wide-column tables.
CELL_MUTATIONS_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("op", StringType()),
    StructField("value", StringType()),
    StructField("amount", LongType()),
    StructField("version", LongType()),
])

# Ticket JSON field names (case-sensitive) and the columns they become.
TICKET_FIELDS = {
    "id_Transaccion": "ticket_id",
    "id_Tienda": "store_id",
    "fecha": "sale_ts",
    "metodoPago": "payment_method",
    "Prendas": "items",
}

# Store hash fields and the store columns they become, in record order.
STORE_FIELDS = {
    "cadena": "brand",
    "sexo": "section",
    "pais": "country",
    "region": "store_region",
    "zona": "sales_zone",
}

# Product hash fields and the product columns they become, in record order.
PRODUCT_FIELDS = {
    "ben": "profit",
    "color": "color",
    "talla": "size_label",
    "nombre": "product_name",
    "modelo": "model",
    "clase": "product_class",
}

STORE_COLUMNS = list(STORE_FIELDS.values())
PRODUCT_COLUMNS = list(PRODUCT_FIELDS.values())

# Position of a message in the feed, and of an item within a message.
MESSAGE_KEY = ["topic_partition", "msg_offset"]
LINE_KEY = ["topic_partition", "msg_offset", "item_pos"]

SALE_LINE_COLUMNS = [
    "topic_partition", "msg_offset", "arrival_ts", "ticket_id", "item_pos", "line_id", "sale_ts",
    "payment_method", "store_id", "brand", "section", "country", "store_region", "sales_zone",
    "product_id", "price", "profit", "color", "size_label", "product_name", "model", "product_class",
]
