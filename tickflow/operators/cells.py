"""Wide-column layout of the result tables: row keys, families, qualifiers, text values.

Row keys join their parts with no separator, as the stored tables do; the
hour prefix ``H`` is ``yyyy/MM/dd HH`` (UTC) followed by one space. Values are
text: integers in decimal, money with exactly two decimals, times as
``yyyy/MM/dd HH:mm:ss``, other text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import dot_decimal_to_money, integer_text_to_long
from tickflow.functions.timefmt import hour_prefix, parse_sale_time_text, sale_time_text
from tickflow.schemas import MONEY

SALE_LINE_FAMILIES = ["D", "T", "P"]

# Cells of one sale line: (family, qualifier, column) in table order.
SALE_LINE_CELLS = [
    ("D", "ID_TRANSACCION", "line_id"),
    ("D", "METODOPAGO", "payment_method"),
    ("D", "FECHA", "sale_ts"),
    ("T", "ID_TIENDA", "store_id"),
    ("T", "CADENA", "brand"),
    ("T", "SEXO", "section"),
    ("T", "PAIS", "country"),
    ("T", "REGION", "store_region"),
    ("T", "ZONA", "sales_zone"),
    ("P", "ID_PRENDA", "product_id"),
    ("P", "PRECIO", "price"),
    ("P", "BENEFICIO", "profit"),
    ("P", "COLOR", "color"),
    ("P", "TALLA", "size_label"),
    ("P", "NOMBRE", "product_name"),
    ("P", "MODELO", "model"),
    ("P", "CLASE", "product_class"),
]

MONEY_COLUMNS = {"price", "profit", "revenue"}
INTEGER_COLUMNS = {"line_id", "store_id", "units"}
TIME_COLUMNS = {"sale_ts", "last_sale_ts"}


def as_text(column: str) -> Column:
    c = F.col(column)
    if column in MONEY_COLUMNS:
        return c.cast(MONEY).cast("string")
    if column in TIME_COLUMNS:
        return sale_time_text(c)
    return c.cast("string")


def _cells(df: DataFrame, keep: list[str], row_key: Column, cells: list[tuple[str, str, str]]) -> DataFrame:
    structs = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), as_text(c).alias("value"))
               for fam, q, c in cells]
    return df.select(*keep, row_key.alias("row_key"), F.inline(F.array(*structs)))


def to_cells(sale_lines_table: DataFrame) -> DataFrame:
    """Seventeen cells per fact row: ``ticket_id, item_pos, row_key, family, qualifier, value``.

    The row key is brand followed by line id; since line ids collide for
    baskets of more than ten items, cells are identified with ticket and position.
    """
    key = F.concat(F.col("brand"), F.col("line_id").cast("string"))
    return _cells(sale_lines_table, ["ticket_id", "item_pos"], key, SALE_LINE_CELLS)


def row_keys(lines: DataFrame) -> DataFrame:
    """The row key each sale line writes in each of the six result tables."""
    h = hour_prefix(F.col("sale_ts"))
    return lines.select(
        "topic_partition", "msg_offset", "item_pos",
        F.concat("brand", F.col("line_id").cast("string")).alias("fact_key"),
        F.concat("brand", F.col("store_id").cast("string")).alias("store_key"),
        F.concat(h, "brand").alias("brand_key"),
        F.concat(h, "sales_zone", "country").alias("country_key"),
        F.concat(h, "brand", "model", "product_class").alias("product_key"),
        F.concat(h, "color").alias("color_key"),
    )


# Cells of the stored KPI tables (family DATA): (qualifier, column) per table.
KPI_LAYOUTS = {
    "store": [("FECHA", "last_sale_ts"), ("ID_TIENDA", "store_id"), ("CADENA", "brand"), ("SEXO", "section"),
              ("PAIS", "country"), ("REGION", "store_region"), ("ZONA", "sales_zone"), ("TOTAL", "revenue")],
    "brand": [("FECHA", "last_sale_ts"), ("CADENA", "brand"), ("TOTAL", "revenue")],
    "country": [("FECHA", "last_sale_ts"), ("ZONA", "sales_zone"), ("PAIS", "country"), ("TOTAL", "revenue")],
    "product": [("FECHA", "last_sale_ts"), ("CADENA", "brand"), ("CLASE", "product_class"),
                ("MODELO", "model"), ("CANTIDAD", "units")],
    "color": [("FECHA", "last_sale_ts"), ("COLOR", "color"), ("CANTIDAD", "units")],
}


def kpi_row_key(source: str) -> Column:
    h = hour_prefix(F.col("hour")) if source != "store" else None
    if source == "store":
        return F.concat("brand", F.col("store_id").cast("string"))
    if source == "brand":
        return F.concat(h, "brand")
    if source == "country":
        return F.concat(h, "sales_zone", "country")
    if source == "product":
        return F.concat(h, "brand", "model", "product_class")
    if source == "color":
        return F.concat(h, "color")
    raise ValueError(f"unknown KPI table {source}")


def kpi_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Wide-column export of the stored KPI tables: ``source, row_key, family, qualifier, value``."""
    out = None
    for source, layout in KPI_LAYOUTS.items():
        cells = [("DATA", q, c) for q, c in layout]
        part = _cells(tables[source], [], kpi_row_key(source), cells).select(
            F.lit(source).alias("source"), "row_key", "family", "qualifier", "value")
        out = part if out is None else out.unionByName(part)
    return out


def fact_cells_to_rows(current_cells: DataFrame) -> DataFrame:
    """Typed sale-line rows from current D/T/P cells, one per row key.

    A column is null when its cell is absent or does not read as its type.
    Cells are pivoted with one conditional aggregate per column (a row holds
    at most one current value per cell, so the aggregate only selects it).
    """
    cells = current_cells.filter(F.col("family").isin(*SALE_LINE_FAMILIES))
    aggs = []
    for fam, q, c in SALE_LINE_CELLS:
        aggs.append(F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value"))).alias(c))
    rows = cells.groupBy("row_key").agg(*aggs)
    typed = {
        "line_id": integer_text_to_long(F.col("line_id")),
        "store_id": integer_text_to_long(F.col("store_id")),
        "sale_ts": parse_sale_time_text(F.col("sale_ts")),
        "price": dot_decimal_to_money(F.col("price")),
        "profit": dot_decimal_to_money(F.col("profit")),
    }
    cols = [F.col("row_key")] + [typed.get(c, F.col(c)).alias(c) for _, _, c in SALE_LINE_CELLS]
    out = rows.select(*cols)
    return out.select("row_key", "line_id", "payment_method", "sale_ts", "store_id", "brand", "section", "country",
                      "store_region", "sales_zone", "product_id", "price", "profit", "color", "size_label",
                      "product_name", "model", "product_class")


def cells_current_rows(current_cells: DataFrame) -> DataFrame:
    """One row per row key: its current cells as a ``family:qualifier -> value`` map.

    A row's cell count is bounded by the table's column layout, so the map is small.
    Two cells whose names only differ in where the family ends (``a:b`` and ``c``,
    ``a`` and ``b:c``) share one entry, which holds the value written last.
    """
    name = F.concat_ws(":", "family", "qualifier")
    named = (current_cells.groupBy("row_key", name.alias("k"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("version"),
                  F.max_by("value", F.struct("version", "family")).alias("v")))
    return (named.groupBy("row_key")
            .agg(F.sum("n").alias("cells"), F.max("version").alias("max_version"),
                 F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("columns")))
