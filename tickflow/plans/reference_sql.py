"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a standalone query over the stored tables registered as views
under their own names (``ticket_feed``, ``lookup_hash``, ``lookup_updates``,
``cell_mutations``), written from the definitions rather than from the Spark
plans: sliding windows are expanded literally, stored tables are built as
literal last-write-wins, deletes are literal ``EXISTS`` tests. The tests run
them in DuckDB with ``TimeZone = 'UTC'`` and compare with the Spark results.
"""

from __future__ import annotations

# Distinct messages, parsed fields, store/product dimensions, classified
# messages and items, and the sale lines. Shared by the queries below.
TICKET_CTES = r"""
feed AS (SELECT topic_partition, msg_offset, msg_key, timezone('UTC', arrival_ts) AS arrival_ts, value
         FROM ticket_feed),
msgs AS (SELECT DISTINCT * FROM feed),
docs AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc FROM msgs
),
kinds AS (
  SELECT *,
    json_type(doc, '$.id_Transaccion') AS k_tid, json_extract_string(doc, '$.id_Transaccion') AS s_tid,
    json_type(doc, '$.id_Tienda') AS k_sid, json_extract_string(doc, '$.id_Tienda') AS s_sid,
    json_type(doc, '$.fecha') AS k_f, json_extract_string(doc, '$.fecha') AS s_f,
    json_type(doc, '$.metodoPago') AS k_pay, json_type(doc, '$.Prendas') AS k_items
  FROM docs
),
fields AS (
  SELECT *,
    CASE WHEN k_tid IN ('BIGINT', 'UBIGINT') OR (k_tid = 'VARCHAR' AND regexp_full_match(s_tid, '-?[0-9]+'))
         THEN TRY_CAST(s_tid AS BIGINT) END AS ticket_id,
    CASE WHEN k_sid IN ('BIGINT', 'UBIGINT') OR (k_sid = 'VARCHAR' AND regexp_full_match(s_sid, '-?[0-9]+'))
         THEN TRY_CAST(s_sid AS BIGINT) END AS store_id,
    CASE WHEN k_f IN ('BIGINT', 'UBIGINT') OR (k_f = 'VARCHAR' AND regexp_full_match(s_f, '-?[0-9]+'))
         THEN TRY_CAST(s_f AS BIGINT) END AS fecha,
    CASE WHEN k_pay = 'VARCHAR' THEN json_extract_string(doc, '$.metodoPago') END AS payment_method,
    CASE WHEN k_items = 'ARRAY' THEN json_extract(doc, '$.Prendas')::JSON[] END AS item_json
  FROM kinds
),
parsed AS (
  SELECT topic_partition, msg_offset, msg_key, arrival_ts, value, ticket_id, store_id,
    CASE WHEN fecha IS NOT NULL THEN make_timestamp(fecha * 1000000) END AS sale_ts, payment_method,
    CASE WHEN item_json IS NOT NULL THEN list_transform(item_json,
      lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE COALESCE(e::VARCHAR, 'null') END)
    END AS items,
    CASE WHEN doc IS NULL THEN 'malformed_json'
         WHEN k_tid IS NULL OR k_tid = 'NULL' OR k_sid IS NULL OR k_sid = 'NULL' OR k_f IS NULL OR k_f = 'NULL'
              OR k_pay IS NULL OR k_pay = 'NULL' OR k_items IS NULL OR k_items = 'NULL' THEN 'missing_field'
         WHEN ticket_id IS NULL OR store_id IS NULL OR fecha IS NULL OR payment_method IS NULL
              OR item_json IS NULL THEN 'bad_field' END AS status
  FROM fields
),
hash AS (SELECT DISTINCT hkey, field, value FROM lookup_hash),
stores AS (
  SELECT hkey AS store_key,
    max(value) FILTER (WHERE field = 'cadena') AS brand, max(value) FILTER (WHERE field = 'sexo') AS section,
    max(value) FILTER (WHERE field = 'pais') AS country, max(value) FILTER (WHERE field = 'region') AS store_region,
    max(value) FILTER (WHERE field = 'zona') AS sales_zone
  FROM hash WHERE field IN ('cadena', 'sexo', 'pais', 'region', 'zona') GROUP BY hkey
),
products AS (
  SELECT hkey AS product_key,
    CASE WHEN regexp_full_match(max(value) FILTER (WHERE field = 'ben'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(max(value) FILTER (WHERE field = 'ben') AS DECIMAL(18, 2)) END AS profit,
    max(value) FILTER (WHERE field = 'color') AS color, max(value) FILTER (WHERE field = 'talla') AS size_label,
    max(value) FILTER (WHERE field = 'nombre') AS product_name, max(value) FILTER (WHERE field = 'modelo') AS model,
    max(value) FILTER (WHERE field = 'clase') AS product_class
  FROM hash WHERE field IN ('ben', 'color', 'talla', 'nombre', 'modelo', 'clase') GROUP BY hkey
),
classified AS (
  SELECT p.*, s.brand, s.section, s.country, s.store_region, s.sales_zone,
    CASE WHEN p.status IS NOT NULL THEN p.status
         WHEN s.store_key IS NULL THEN 'unknown_store'
         WHEN s.brand IS NULL OR s.section IS NULL OR s.country IS NULL OR s.store_region IS NULL
              OR s.sales_zone IS NULL THEN 'incomplete_dimension' END AS reason
  FROM parsed p LEFT JOIN stores s ON CAST(p.store_id AS VARCHAR) = s.store_key
),
exploded AS (
  SELECT c.*, len(c.items) AS basket_size, g.pos::INTEGER AS item_pos, c.items[g.pos + 1] AS token
  FROM classified c, LATERAL (SELECT unnest(range(len(c.items))) AS pos) g
  WHERE c.reason IS NULL
),
items AS (
  SELECT e.*, split_part(e.token, ':', 1) AS product_id,
    CASE WHEN contains(e.token, ':') THEN split_part(e.token, ':', 2) END AS price_text
  FROM exploded e
),
item_checks AS (
  SELECT i.*, pr.profit, pr.color, pr.size_label, pr.product_name, pr.model, pr.product_class,
    CASE WHEN regexp_full_match(i.price_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(i.price_text AS DECIMAL(18, 2)) END
      AS price,
    pr.product_key IS NOT NULL AS product_known,
    pr.profit IS NOT NULL AND pr.color IS NOT NULL AND pr.size_label IS NOT NULL AND pr.product_name IS NOT NULL
      AND pr.model IS NOT NULL AND pr.product_class IS NOT NULL AS product_complete
  FROM items i LEFT JOIN products pr ON i.product_id = pr.product_key
),
item_reasons AS (
  SELECT *, CASE WHEN price IS NULL THEN 'bad_item' WHEN NOT product_known THEN 'unknown_product'
                 WHEN NOT product_complete THEN 'incomplete_dimension' END AS item_reason
  FROM item_checks
),
lines AS (
  SELECT topic_partition, msg_offset, arrival_ts, ticket_id, item_pos, ticket_id * 10 + item_pos AS line_id, sale_ts,
    payment_method, store_id, brand, section, country, store_region, sales_zone, product_id, price, profit, color,
    size_label, product_name, model, product_class
  FROM item_reasons WHERE item_reason IS NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + TICKET_CTES + body


PARSE_TICKETS_SQL = _with("""
SELECT topic_partition, msg_offset, ticket_id, store_id, sale_ts, payment_method, items, status FROM parsed
""")

READ_TICKET_STREAM_SQL = """
SELECT DISTINCT topic_partition, msg_offset, msg_key, timezone('UTC', arrival_ts) AS arrival_ts, value
FROM ticket_feed
"""

STORE_DIMENSION_SQL = _with("""
SELECT store_key AS store_id, brand, section, country, store_region, sales_zone,
  brand IS NOT NULL AND section IS NOT NULL AND country IS NOT NULL AND store_region IS NOT NULL
  AND sales_zone IS NOT NULL AS complete
FROM stores
""")

PRODUCT_DIMENSION_SQL = _with("""
SELECT product_key AS product_id, profit, color, size_label, product_name, model, product_class,
  profit IS NOT NULL AND color IS NOT NULL AND size_label IS NOT NULL AND product_name IS NOT NULL
  AND model IS NOT NULL AND product_class IS NOT NULL AS complete
FROM products
""")

EXPLODE_ITEMS_SQL = _with("""
SELECT p.topic_partition, p.msg_offset, p.ticket_id, p.store_id, p.sale_ts, g.pos::INTEGER AS item_pos,
  p.items[g.pos + 1] AS token, split_part(p.items[g.pos + 1], ':', 1) AS product_id,
  CASE WHEN contains(p.items[g.pos + 1], ':') THEN split_part(p.items[g.pos + 1], ':', 2) END AS price_text
FROM parsed p, LATERAL (SELECT unnest(range(len(p.items))) AS pos) g
WHERE p.status IS NULL
""")

JOIN_STORES_SQL = _with("""
SELECT topic_partition, msg_offset, ticket_id, store_id, sale_ts, brand, section, country, store_region, sales_zone
FROM classified WHERE status IS NULL
""")

JOIN_PRODUCTS_SQL = _with("""
SELECT p.topic_partition, p.msg_offset, g.pos::INTEGER AS item_pos, split_part(p.items[g.pos + 1], ':', 1) AS product_id,
  pr.profit, pr.color, pr.size_label, pr.product_name, pr.model, pr.product_class
FROM parsed p, LATERAL (SELECT unnest(range(len(p.items))) AS pos) g
LEFT JOIN products pr ON split_part(p.items[g.pos + 1], ':', 1) = pr.product_key
WHERE p.status IS NULL
""")

ENRICH_SALE_LINES_SQL = _with("SELECT * FROM lines")

REJECTED_RECORDS_SQL = _with("""
SELECT topic_partition, msg_offset, NULL::INTEGER AS item_pos, arrival_ts, reason, value AS payload
FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT topic_partition, msg_offset, item_pos, arrival_ts, item_reason AS reason, token AS payload
FROM item_reasons WHERE item_reason IS NOT NULL
""")


def _hour(col: str) -> str:
    return f"make_timestamp((epoch_us({col}) // 3600000000) * 3600000000)"


BRAND_SALES_HOURLY_SQL = _with(f"""
SELECT {_hour('sale_ts')} AS window_start, {_hour('sale_ts')} + INTERVAL 1 HOUR AS window_end, brand,
  max(sale_ts) AS last_sale_ts, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM lines GROUP BY ALL
""")

ZONE_SALES_HOURLY_SQL = _with(f"""
SELECT {_hour('sale_ts')} AS window_start, {_hour('sale_ts')} + INTERVAL 1 HOUR AS window_end, sales_zone,
  max(sale_ts) AS last_sale_ts, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM lines GROUP BY ALL
""")

COUNTRY_SALES_HOURLY_SQL = _with(f"""
, ranked AS (
  SELECT *, {_hour('sale_ts')} AS ws,
    row_number() OVER (PARTITION BY {_hour('sale_ts')}, country ORDER BY sale_ts, ticket_id, item_pos) AS rn
  FROM lines
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, country,
  max(sales_zone) FILTER (WHERE rn = 1) AS sales_zone, max(sale_ts) AS last_sale_ts,
  CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM ranked GROUP BY ws, country
""")

TOTAL_SALES_TUMBLING_SQL = _with("""
SELECT make_timestamp((epoch_us(sale_ts) // 20000000) * 20000000) AS window_start,
  make_timestamp((epoch_us(sale_ts) // 20000000) * 20000000) + INTERVAL 20 SECOND AS window_end,
  count(*) AS lines, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM lines GROUP BY ALL
""")


def _sliding(time_col: str, keys: str, measures: str) -> str:
    """Literal sliding windows: each line placed in the 120 windows that contain it."""
    return f"""
, placed AS (
  SELECT l.*, make_timestamp((epoch_us({time_col}) // 30000000) * 30000000 - k * 30000000) AS window_start
  FROM lines l, range(120) r(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, {keys}, {measures}
FROM placed GROUP BY window_start, {keys}
"""


STORE_SALES_SLIDING_SQL = _with(_sliding(
    "sale_ts", "store_id, brand, section, country, store_region, sales_zone",
    "max(sale_ts) AS last_sale_ts, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue"))

PRODUCT_UNITS_SLIDING_SQL = _with(_sliding(
    "sale_ts", "brand, product_class, model", "max(sale_ts) AS last_sale_ts, count(*) AS units"))

COLOR_UNITS_SLIDING_SQL = _with(_sliding("sale_ts", "color", "max(sale_ts) AS last_sale_ts, count(*) AS units"))

ARRIVAL_TIME_STORE_SALES_SLIDING_SQL = _with(_sliding(
    "arrival_ts", "store_id, brand, section, country, store_region, sales_zone",
    "arg_max(sale_ts, (epoch_us(arrival_ts), topic_partition, msg_offset, item_pos)) AS last_sale_ts, "
    "CAST(sum(price) AS DECIMAL(18, 2)) AS revenue"))

ARRIVAL_TIME_BRAND_SALES_SQL = _with(f"""
SELECT {_hour('arrival_ts')} AS window_start, {_hour('arrival_ts')} + INTERVAL 1 HOUR AS window_end, brand,
  arg_max(sale_ts, (epoch_us(arrival_ts), topic_partition, msg_offset, item_pos)) AS last_sale_ts,
  CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM lines GROUP BY ALL
""")

BRAND_SALES_HOURLY_DEDUP_SQL = _with(f"""
, firsts AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY ticket_id, item_pos
                                                 ORDER BY arrival_ts, topic_partition, msg_offset) = 1
)
SELECT {_hour('sale_ts')} AS window_start, {_hour('sale_ts')} + INTERVAL 1 HOUR AS window_end, brand,
  max(sale_ts) AS last_sale_ts, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM firsts GROUP BY ALL
""")

COLOR_UNITS_RUNNING_SQL = _with("""
SELECT topic_partition, msg_offset, item_pos, sale_ts, color,
  count(*) OVER (PARTITION BY color ORDER BY sale_ts, ticket_id, item_pos, topic_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS units_so_far
FROM lines
""")

PRODUCT_UNITS_RUNNING_SQL = _with("""
SELECT topic_partition, msg_offset, item_pos, sale_ts, brand, model, product_class,
  count(*) OVER (PARTITION BY brand, model, product_class
                 ORDER BY sale_ts, ticket_id, item_pos, topic_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS units_so_far
FROM lines
""")


def _top(sliding_sql: str, partition: str, order: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS INTEGER) AS rank
  FROM ({sliding_sql}) s
) WHERE rank <= 5
"""


TOP_STORES_PER_BRAND_SQL = _top(STORE_SALES_SLIDING_SQL, "window_start, brand", "revenue DESC, store_id",
                                "window_start, window_end, brand, rank, store_id, revenue")
TOP_PRODUCTS_PER_BRAND_SQL = _top(PRODUCT_UNITS_SLIDING_SQL, "window_start, brand",
                                  "units DESC, product_class, model",
                                  "window_start, window_end, brand, rank, product_class, model, units")
TOP_COLORS_SQL = _top(COLOR_UNITS_SLIDING_SQL, "window_start", "units DESC, color",
                      "window_start, window_end, rank, color, units")

SALE_LINES_TABLE_SQL = _with("""
SELECT brand, ticket_id, item_pos, line_id, arrival_ts, sale_ts, payment_method, store_id, section, country,
  store_region, sales_zone, product_id, price, profit, color, size_label, product_name, model, product_class
FROM lines
QUALIFY row_number() OVER (PARTITION BY brand, ticket_id, item_pos
                           ORDER BY arrival_ts DESC, topic_partition DESC, msg_offset DESC) = 1
""")

# Stored sliding tables as literal last-write-wins over every window.
STORE_SALES_TABLE_SQL = f"""
SELECT brand, store_id, section, country, store_region, sales_zone, window_end, last_sale_ts, revenue
FROM ({STORE_SALES_SLIDING_SQL}) w
QUALIFY row_number() OVER (PARTITION BY brand, store_id ORDER BY window_end DESC) = 1
"""

PRODUCT_UNITS_TABLE_SQL = f"""
SELECT {_hour('last_sale_ts')} AS hour, brand, model, product_class, window_end, last_sale_ts, units
FROM ({PRODUCT_UNITS_SLIDING_SQL}) w
QUALIFY row_number() OVER (PARTITION BY {_hour('last_sale_ts')}, brand, model, product_class
                           ORDER BY window_end DESC) = 1
"""

COLOR_UNITS_TABLE_SQL = f"""
SELECT {_hour('last_sale_ts')} AS hour, color, window_end, last_sale_ts, units
FROM ({COLOR_UNITS_SLIDING_SQL}) w
QUALIFY row_number() OVER (PARTITION BY {_hour('last_sale_ts')}, color ORDER BY window_end DESC) = 1
"""

BRAND_SALES_TABLE_SQL = f"""
SELECT window_start AS hour, brand, last_sale_ts, revenue FROM ({BRAND_SALES_HOURLY_SQL}) b
"""

COUNTRY_SALES_TABLE_SQL = f"""
SELECT window_start AS hour, sales_zone, country, last_sale_ts, revenue FROM ({COUNTRY_SALES_HOURLY_SQL}) c
"""

TO_CELLS_SQL = f"""
SELECT ticket_id, item_pos, brand || line_id::VARCHAR AS row_key, c.family, c.qualifier, c.value
FROM ({SALE_LINES_TABLE_SQL}) t,
LATERAL (VALUES
  ('D', 'ID_TRANSACCION', line_id::VARCHAR), ('D', 'METODOPAGO', payment_method),
  ('D', 'FECHA', strftime(sale_ts, '%Y/%m/%d %H:%M:%S')),
  ('T', 'ID_TIENDA', store_id::VARCHAR), ('T', 'CADENA', brand), ('T', 'SEXO', section), ('T', 'PAIS', country),
  ('T', 'REGION', store_region), ('T', 'ZONA', sales_zone),
  ('P', 'ID_PRENDA', product_id), ('P', 'PRECIO', price::VARCHAR), ('P', 'BENEFICIO', profit::VARCHAR),
  ('P', 'COLOR', color), ('P', 'TALLA', size_label), ('P', 'NOMBRE', product_name), ('P', 'MODELO', model),
  ('P', 'CLASE', product_class)
) c(family, qualifier, value)
"""

ROW_KEYS_SQL = _with("""
SELECT topic_partition, msg_offset, item_pos,
  brand || line_id::VARCHAR AS fact_key, brand || store_id::VARCHAR AS store_key,
  strftime(sale_ts, '%Y/%m/%d %H ') || brand AS brand_key,
  strftime(sale_ts, '%Y/%m/%d %H ') || sales_zone || country AS country_key,
  strftime(sale_ts, '%Y/%m/%d %H ') || brand || model || product_class AS product_key,
  strftime(sale_ts, '%Y/%m/%d %H ') || color AS color_key
FROM lines
""")

# ---- change logs ------------------------------------------------------------

CHANGES_CTES = """
changes AS (SELECT DISTINCT * FROM cell_mutations),
checked AS (
  SELECT *, CASE
    WHEN op IS NULL OR op NOT IN ('put', 'increment', 'append', 'delete_version', 'delete_column', 'delete_family',
                                  'delete_row') THEN 'unknown_op'
    WHEN row_key IS NULL THEN 'missing_row_key'
    WHEN version < 0 THEN 'negative_version'
    WHEN family IS NULL AND op <> 'delete_row' THEN 'missing_family'
    WHEN qualifier IS NULL AND op IN ('put', 'increment', 'append', 'delete_version', 'delete_column')
      THEN 'missing_qualifier'
    WHEN value IS NULL AND op IN ('put', 'append') THEN 'missing_value'
    WHEN amount IS NULL AND op = 'increment' THEN 'missing_amount' END AS reason
  FROM changes
),
valid AS (SELECT *, COALESCE(version, seq) AS v FROM checked WHERE reason IS NULL),
puts AS (SELECT * FROM valid WHERE op = 'put'),
last_put AS (
  SELECT row_key, family, qualifier, max(seq) AS p_seq, arg_max(value, seq) AS p_value FROM puts GROUP BY ALL
)
"""


def _changes(body: str) -> str:
    return "WITH " + CHANGES_CTES + body


INVALID_CHANGES_SQL = _changes("SELECT seq, reason FROM checked WHERE reason IS NOT NULL")

CHANGES_PUT_SQL = _changes("""
SELECT row_key, family, qualifier, max(seq) AS seq, arg_max(value, seq) AS value FROM puts GROUP BY ALL
""")

CHANGES_PUT_VERSIONED_SQL = _changes("""
SELECT row_key, family, qualifier, v AS version, seq, value FROM puts
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY v DESC, seq DESC) = 1
""")

CHANGES_INCREMENT_SQL = _changes("""
SELECT i.row_key, i.family, i.qualifier,
  CASE WHEN max(p.p_seq) IS NULL THEN 0
       WHEN regexp_full_match(max(p.p_value), '-?[0-9]+') THEN TRY_CAST(max(p.p_value) AS BIGINT) END
  + CAST(COALESCE(sum(i.amount) FILTER (WHERE p.p_seq IS NULL OR i.seq > p.p_seq), 0) AS BIGINT) AS counter
FROM valid i LEFT JOIN last_put p USING (row_key, family, qualifier)
WHERE i.op = 'increment'
GROUP BY i.row_key, i.family, i.qualifier
""")

CHANGES_APPEND_SQL = _changes("""
SELECT a.row_key, a.family, a.qualifier,
  COALESCE(max(p.p_value), '')
  || COALESCE(string_agg(a.value, '' ORDER BY a.seq) FILTER (WHERE p.p_seq IS NULL OR a.seq > p.p_seq), '') AS text
FROM valid a LEFT JOIN last_put p USING (row_key, family, qualifier)
WHERE a.op = 'append'
GROUP BY a.row_key, a.family, a.qualifier
""")


def _deleted_puts(op: str, scope_match: str) -> str:
    return _changes(f"""
, survivors AS (
  SELECT p.* FROM puts p
  WHERE NOT EXISTS (
    SELECT 1 FROM valid d WHERE d.op = '{op}' AND {scope_match} AND d.seq > p.seq
      AND (d.version IS NULL OR d.version >= p.v))
)
SELECT row_key, family, qualifier, v AS version, seq, value FROM survivors
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY v DESC, seq DESC) = 1
""")


CHANGES_DELETE_ROW_SQL = _deleted_puts("delete_row", "d.row_key = p.row_key")
CHANGES_DELETE_FAMILY_SQL = _deleted_puts("delete_family", "d.row_key = p.row_key AND d.family = p.family")
CHANGES_DELETE_COLUMN_SQL = _deleted_puts(
    "delete_column", "d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier")

# ---- dimensions -------------------------------------------------------------

STORES_AS_OF_END_SQL = """
WITH dump AS (SELECT DISTINCT hkey, field, value FROM lookup_hash),
edits AS (SELECT DISTINCT * FROM lookup_updates),
last_edit AS (
  SELECT hkey, field, value, update_seq AS s FROM edits
  QUALIFY row_number() OVER (PARTITION BY hkey, field ORDER BY update_seq DESC) = 1
),
merged AS (
  SELECT COALESCE(d.hkey, e.hkey) AS hkey, COALESCE(d.field, e.field) AS field,
    CASE WHEN e.s IS NOT NULL THEN e.value ELSE d.value END AS value
  FROM dump d FULL OUTER JOIN last_edit e ON d.hkey = e.hkey AND d.field = e.field
),
h AS (SELECT * FROM merged WHERE value IS NOT NULL)
SELECT hkey AS store_id,
  max(value) FILTER (WHERE field = 'cadena') AS brand, max(value) FILTER (WHERE field = 'sexo') AS section,
  max(value) FILTER (WHERE field = 'pais') AS country, max(value) FILTER (WHERE field = 'region') AS store_region,
  max(value) FILTER (WHERE field = 'zona') AS sales_zone,
  count(*) FILTER (WHERE field IN ('cadena', 'sexo', 'pais', 'region', 'zona')) = 5 AS complete
FROM h WHERE field IN ('cadena', 'sexo', 'pais', 'region', 'zona') GROUP BY hkey
"""

DIMENSION_ISSUES_SQL = r"""
WITH h AS (SELECT DISTINCT hkey, field, value FROM lookup_hash),
kinds AS (
  SELECT 'store' AS kind, unnest(['cadena', 'sexo', 'pais', 'region', 'zona']) AS field
  UNION ALL SELECT 'product', unnest(['ben', 'color', 'talla', 'nombre', 'modelo', 'clase'])
),
keys AS (SELECT DISTINCT h.hkey, k.kind FROM h JOIN kinds k ON h.field = k.field),
expected AS (SELECT keys.hkey, keys.kind, kinds.field FROM keys JOIN kinds USING (kind)),
joined AS (SELECT e.*, h.value FROM expected e LEFT JOIN h USING (hkey, field))
SELECT hkey, kind, 'missing_' || field AS issue FROM joined WHERE value IS NULL
UNION ALL
SELECT hkey, kind, 'untrimmed_' || field FROM joined WHERE regexp_matches(value, '^\s|\s$')
UNION ALL
SELECT hkey, kind, 'bad_profit' FROM joined
WHERE field = 'ben' AND value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
"""

# ---- reports ----------------------------------------------------------------

REJECT_SUMMARY_SQL = f"""
SELECT {_hour('arrival_ts')} AS hour, CASE WHEN item_pos IS NULL THEN 'message' ELSE 'item' END AS level, reason,
  count(*) AS rejects
FROM ({REJECTED_RECORDS_SQL}) r GROUP BY ALL
"""

BASKET_SIZE_DISTRIBUTION_SQL = _with("""
, t AS (SELECT len(items)::INTEGER AS basket_size, count(*) AS tickets FROM parsed WHERE status IS NULL GROUP BY ALL),
l AS (SELECT basket_size::INTEGER AS basket_size, count(*) AS lines FROM item_reasons WHERE item_reason IS NULL
      GROUP BY ALL)
SELECT t.basket_size, t.tickets, COALESCE(l.lines, 0) AS lines FROM t LEFT JOIN l USING (basket_size)
""")

REVENUE_RECONCILIATION_SQL = f"""
WITH base AS (
  SELECT window_start AS hour, sum(lines) AS lines, CAST(sum(revenue) AS DECIMAL(18, 2)) AS line_revenue
  FROM ({_with(f"SELECT {_hour('sale_ts')} AS window_start, count(*) AS lines, sum(price) AS revenue "
               "FROM lines GROUP BY ALL")}) x GROUP BY ALL
),
b AS (SELECT window_start AS hour, CAST(sum(revenue) AS DECIMAL(18, 2)) AS r FROM ({BRAND_SALES_HOURLY_SQL}) x
      GROUP BY ALL),
c AS (SELECT window_start AS hour, CAST(sum(revenue) AS DECIMAL(18, 2)) AS r FROM ({COUNTRY_SALES_HOURLY_SQL}) x
      GROUP BY ALL),
z AS (SELECT window_start AS hour, CAST(sum(revenue) AS DECIMAL(18, 2)) AS r FROM ({ZONE_SALES_HOURLY_SQL}) x
      GROUP BY ALL)
SELECT base.hour, CAST(base.lines AS BIGINT) AS lines, base.line_revenue, b.r AS brand_revenue,
  c.r AS country_revenue, z.r AS zone_revenue,
  COALESCE(base.line_revenue = b.r AND base.line_revenue = c.r AND base.line_revenue = z.r, false) AS balanced
FROM base LEFT JOIN b USING (hour) LEFT JOIN c USING (hour) LEFT JOIN z USING (hour)
"""

DUPLICATE_TICKET_REPORT_SQL = _with("""
SELECT ticket_id, arg_min(store_id, (epoch_us(arrival_ts), topic_partition, msg_offset)) AS store_id,
  count(*) AS messages, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
  count(DISTINCT value) = 1 AS identical
FROM parsed WHERE status IS NULL GROUP BY ticket_id HAVING count(*) >= 2
""")

LATE_ARRIVAL_REPORT_SQL = _with("""
, d AS (SELECT store_id, trunc((epoch_us(arrival_ts) - epoch_us(sale_ts)) / 1000000)::BIGINT AS delay
        FROM parsed WHERE status IS NULL)
SELECT store_id, count(*) AS tickets, count(*) FILTER (WHERE delay > 600) AS late_tickets,
  count(*) FILTER (WHERE delay < 0) AS early_tickets, max(delay) AS max_delay_seconds
FROM d GROUP BY store_id
""")

FEED_VOLUME_HOURLY_SQL = _with(f"""
, r AS (SELECT {_hour('arrival_ts')} AS hour, count(*) AS rows FROM feed GROUP BY ALL),
m AS (SELECT {_hour('arrival_ts')} AS hour, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS acc,
        count(*) FILTER (WHERE reason IS NOT NULL) AS rej FROM classified GROUP BY ALL),
i AS (SELECT {_hour('arrival_ts')} AS hour, count(*) FILTER (WHERE item_reason IS NULL) AS lines,
        count(*) FILTER (WHERE item_reason IS NOT NULL) AS rejected_items FROM item_reasons GROUP BY ALL)
SELECT r.hour, r.rows, COALESCE(m.messages, 0) AS messages, r.rows - COALESCE(m.messages, 0) AS redelivered,
  COALESCE(m.acc, 0) AS accepted_tickets, COALESCE(m.rej, 0) AS rejected_tickets, COALESCE(i.lines, 0) AS lines,
  COALESCE(i.rejected_items, 0) AS rejected_items
FROM r LEFT JOIN m USING (hour) LEFT JOIN i USING (hour)
""")

UNKNOWN_KEYS_REPORT_SQL = _with("""
, u AS (
  SELECT 'store' AS kind, store_id::VARCHAR AS id, arrival_ts FROM classified WHERE reason = 'unknown_store'
  UNION ALL
  SELECT 'product', product_id, arrival_ts FROM item_reasons WHERE item_reason = 'unknown_product'
)
SELECT kind, id, count(*) AS "references", min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM u GROUP BY ALL
""")

OFFSET_GAP_REPORT_SQL = """
SELECT topic_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
  count(DISTINCT msg_offset) AS messages,
  max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
  count(*) - count(DISTINCT msg_offset) AS redelivered,
  timezone('UTC', min(arrival_ts)) AS first_arrival_ts, timezone('UTC', max(arrival_ts)) AS last_arrival_ts
FROM ticket_feed GROUP BY topic_partition
"""

# Query name -> reference SQL, for the queries whose result the SQL states exactly.
REFERENCE_SQL = {
    "read_ticket_stream": READ_TICKET_STREAM_SQL,
    "parse_tickets": PARSE_TICKETS_SQL,
    "store_dimension": STORE_DIMENSION_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "explode_items": EXPLODE_ITEMS_SQL,
    "join_stores": JOIN_STORES_SQL,
    "join_products": JOIN_PRODUCTS_SQL,
    "enrich_sale_lines": ENRICH_SALE_LINES_SQL,
    "rejected_records": REJECTED_RECORDS_SQL,
    "brand_sales_hourly": BRAND_SALES_HOURLY_SQL,
    "country_sales_hourly": COUNTRY_SALES_HOURLY_SQL,
    "zone_sales_hourly": ZONE_SALES_HOURLY_SQL,
    "total_sales_tumbling": TOTAL_SALES_TUMBLING_SQL,
    "store_sales_sliding": STORE_SALES_SLIDING_SQL,
    "product_units_sliding": PRODUCT_UNITS_SLIDING_SQL,
    "color_units_sliding": COLOR_UNITS_SLIDING_SQL,
    "color_units_running": COLOR_UNITS_RUNNING_SQL,
    "product_units_running": PRODUCT_UNITS_RUNNING_SQL,
    "top_stores_per_brand": TOP_STORES_PER_BRAND_SQL,
    "top_products_per_brand": TOP_PRODUCTS_PER_BRAND_SQL,
    "top_colors": TOP_COLORS_SQL,
    "arrival_time_brand_sales": ARRIVAL_TIME_BRAND_SALES_SQL,
    "arrival_time_store_sales_sliding": ARRIVAL_TIME_STORE_SALES_SLIDING_SQL,
    "brand_sales_hourly_dedup": BRAND_SALES_HOURLY_DEDUP_SQL,
    "sale_lines_table": SALE_LINES_TABLE_SQL,
    "store_sales_table": STORE_SALES_TABLE_SQL,
    "product_units_table": PRODUCT_UNITS_TABLE_SQL,
    "color_units_table": COLOR_UNITS_TABLE_SQL,
    "brand_sales_table": BRAND_SALES_TABLE_SQL,
    "country_sales_table": COUNTRY_SALES_TABLE_SQL,
    "to_cells": TO_CELLS_SQL,
    "row_keys": ROW_KEYS_SQL,
    "invalid_changes": INVALID_CHANGES_SQL,
    "changes_put": CHANGES_PUT_SQL,
    "changes_put_versioned": CHANGES_PUT_VERSIONED_SQL,
    "changes_increment": CHANGES_INCREMENT_SQL,
    "changes_append": CHANGES_APPEND_SQL,
    "changes_delete_row": CHANGES_DELETE_ROW_SQL,
    "changes_delete_family": CHANGES_DELETE_FAMILY_SQL,
    "changes_delete_column": CHANGES_DELETE_COLUMN_SQL,
    "stores_as_of": STORES_AS_OF_END_SQL,
    "dimension_issues": DIMENSION_ISSUES_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "duplicate_ticket_report": DUPLICATE_TICKET_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "feed_volume_hourly": FEED_VOLUME_HOURLY_SQL,
    "unknown_keys_report": UNKNOWN_KEYS_REPORT_SQL,
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
}

INGEST_TICKET_FEED_SQL = _with("""
SELECT topic_partition, msg_offset, arrival_ts, ticket_id, store_id, sale_ts, payment_method, items
FROM parsed WHERE status IS NULL
""")

STREAM_COLOR_UNITS_RUNNING_SQL = _with("""
SELECT color, count(*) AS units, max(sale_ts) AS last_sale_ts FROM lines GROUP BY color
""")

PRODUCTS_AS_OF_END_SQL = r"""
WITH dump AS (SELECT DISTINCT hkey, field, value FROM lookup_hash),
edits AS (SELECT DISTINCT * FROM lookup_updates),
last_edit AS (
  SELECT hkey, field, value, update_seq AS s FROM edits
  QUALIFY row_number() OVER (PARTITION BY hkey, field ORDER BY update_seq DESC) = 1
),
merged AS (
  SELECT COALESCE(d.hkey, e.hkey) AS hkey, COALESCE(d.field, e.field) AS field,
    CASE WHEN e.s IS NOT NULL THEN e.value ELSE d.value END AS value
  FROM dump d FULL OUTER JOIN last_edit e ON d.hkey = e.hkey AND d.field = e.field
),
h AS (SELECT * FROM merged WHERE value IS NOT NULL AND field IN ('ben', 'color', 'talla', 'nombre', 'modelo', 'clase')),
p AS (
  SELECT hkey AS product_id,
    CASE WHEN regexp_full_match(max(value) FILTER (WHERE field = 'ben'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(max(value) FILTER (WHERE field = 'ben') AS DECIMAL(18, 2)) END AS profit,
    max(value) FILTER (WHERE field = 'color') AS color, max(value) FILTER (WHERE field = 'talla') AS size_label,
    max(value) FILTER (WHERE field = 'nombre') AS product_name, max(value) FILTER (WHERE field = 'modelo') AS model,
    max(value) FILTER (WHERE field = 'clase') AS product_class
  FROM h GROUP BY hkey
)
SELECT *, profit IS NOT NULL AND color IS NOT NULL AND size_label IS NOT NULL AND product_name IS NOT NULL
  AND model IS NOT NULL AND product_class IS NOT NULL AS complete
FROM p
"""

DIMENSION_CHANGE_HISTORY_SQL = """
WITH events AS (
  SELECT DISTINCT hkey, field, value, NULL::TIMESTAMP AS ts, NULL::BIGINT AS seq FROM lookup_hash
  UNION ALL
  SELECT DISTINCT hkey, field, value, timezone('UTC', update_ts), update_seq FROM lookup_updates
),
ordered AS (
  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM events
  WINDOW w AS (PARTITION BY hkey, field ORDER BY seq ASC NULLS FIRST)
),
changes AS (SELECT * FROM ordered WHERE rn = 1 OR value IS DISTINCT FROM prev),
periods AS (
  SELECT *, lead(ts) OVER (PARTITION BY hkey, field ORDER BY seq ASC NULLS FIRST) AS valid_to FROM changes
)
SELECT hkey, field, value, ts AS valid_from, valid_to FROM periods WHERE value IS NOT NULL
"""

REFERENCE_SQL.update({
    "ingest_ticket_feed": INGEST_TICKET_FEED_SQL,
    "stream_color_units_running": STREAM_COLOR_UNITS_RUNNING_SQL,
    "products_as_of": PRODUCTS_AS_OF_END_SQL,
    "dimension_change_history": DIMENSION_CHANGE_HISTORY_SQL,
})

# Enrichment against the hash as it stood at each message's arrival: for every looked-up key and
# field, the latest edit (by update_seq) at or before the arrival wins over the dump value; a null
# edit removes the field.
LIVE_TICKET_CTES = TICKET_CTES.split("hash AS (", 1)[0] + r"""
dump AS (SELECT DISTINCT hkey, field, value FROM lookup_hash),
edits AS (SELECT DISTINCT update_seq, timezone('UTC', update_ts) AS update_ts, hkey, field, value
          FROM lookup_updates),
versions AS (
  SELECT hkey, field, value, -1 AS seq, NULL::TIMESTAMP AS ts FROM dump
  UNION ALL SELECT hkey, field, value, update_seq, update_ts FROM edits
),
store_at AS (
  SELECT p.topic_partition, p.msg_offset, v.field, v.value
  FROM parsed p JOIN versions v ON v.hkey = CAST(p.store_id AS VARCHAR)
   AND v.field IN ('cadena', 'sexo', 'pais', 'region', 'zona') AND (v.ts IS NULL OR v.ts <= p.arrival_ts)
  WHERE p.status IS NULL
  QUALIFY row_number() OVER (PARTITION BY p.topic_partition, p.msg_offset, v.field ORDER BY v.seq DESC) = 1
),
store_rows AS (
  SELECT topic_partition, msg_offset,
    max(value) FILTER (WHERE field = 'cadena') AS brand, max(value) FILTER (WHERE field = 'sexo') AS section,
    max(value) FILTER (WHERE field = 'pais') AS country, max(value) FILTER (WHERE field = 'region') AS store_region,
    max(value) FILTER (WHERE field = 'zona') AS sales_zone, count(value) AS known_fields
  FROM store_at GROUP BY ALL
),
classified AS (
  SELECT p.*, s.brand, s.section, s.country, s.store_region, s.sales_zone,
    CASE WHEN p.status IS NOT NULL THEN p.status
         WHEN COALESCE(s.known_fields, 0) = 0 THEN 'unknown_store'
         WHEN s.known_fields < 5 THEN 'incomplete_dimension' END AS reason
  FROM parsed p LEFT JOIN store_rows s USING (topic_partition, msg_offset)
),
exploded AS (
  SELECT c.*, g.pos::INTEGER AS item_pos, c.items[g.pos + 1] AS token
  FROM classified c, LATERAL (SELECT unnest(range(len(c.items))) AS pos) g
  WHERE c.reason IS NULL
),
items AS (
  SELECT e.*, split_part(e.token, ':', 1) AS product_id,
    CASE WHEN contains(e.token, ':') THEN split_part(e.token, ':', 2) END AS price_text
  FROM exploded e
),
product_at AS (
  SELECT i.topic_partition, i.msg_offset, i.item_pos, v.field, v.value
  FROM items i JOIN versions v ON v.hkey = i.product_id
   AND v.field IN ('ben', 'color', 'talla', 'nombre', 'modelo', 'clase') AND (v.ts IS NULL OR v.ts <= i.arrival_ts)
  QUALIFY row_number() OVER (PARTITION BY i.topic_partition, i.msg_offset, i.item_pos, v.field ORDER BY v.seq DESC) = 1
),
product_rows AS (
  SELECT topic_partition, msg_offset, item_pos,
    CASE WHEN regexp_full_match(max(value) FILTER (WHERE field = 'ben'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(max(value) FILTER (WHERE field = 'ben') AS DECIMAL(18, 2)) END AS profit,
    max(value) FILTER (WHERE field = 'color') AS color, max(value) FILTER (WHERE field = 'talla') AS size_label,
    max(value) FILTER (WHERE field = 'nombre') AS product_name, max(value) FILTER (WHERE field = 'modelo') AS model,
    max(value) FILTER (WHERE field = 'clase') AS product_class, count(value) AS known_fields
  FROM product_at GROUP BY ALL
),
lines AS (
  SELECT i.topic_partition, i.msg_offset, i.arrival_ts, i.ticket_id, i.item_pos, i.ticket_id * 10 + i.item_pos AS line_id,
    i.sale_ts, i.payment_method, i.store_id, i.brand, i.section, i.country, i.store_region, i.sales_zone,
    i.product_id, TRY_CAST(i.price_text AS DECIMAL(18, 2)) AS price, r.profit, r.color, r.size_label, r.product_name,
    r.model, r.product_class
  FROM items i JOIN product_rows r USING (topic_partition, msg_offset, item_pos)
  WHERE regexp_full_match(i.price_text, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(i.price_text AS DECIMAL(18, 2)) IS NOT NULL
    AND r.known_fields = 6 AND r.profit IS NOT NULL
)
"""

ENRICH_LIVE_DIMENSIONS_SQL = "WITH " + LIVE_TICKET_CTES + "SELECT * FROM lines"

REFERENCE_SQL["enrich_live_dimensions"] = ENRICH_LIVE_DIMENSIONS_SQL

DAILY_SALES_CUBE_SQL = _with("""
SELECT CAST(sale_ts AS DATE) AS day, sales_zone, country, brand, section,
  count(DISTINCT (topic_partition, msg_offset)) AS tickets, count(*) AS lines, count(DISTINCT product_id) AS products,
  CAST(sum(price) AS DECIMAL(18, 2)) AS revenue, CAST(sum(profit) AS DECIMAL(18, 2)) AS profit
FROM lines GROUP BY CAST(sale_ts AS DATE), CUBE (sales_zone, country, brand, section)
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH groups AS (SELECT DISTINCT brand, ticket_id, product_class, model FROM ({SALE_LINES_TABLE_SQL})),
totals AS (SELECT brand, count(DISTINCT ticket_id) AS n FROM groups GROUP BY brand),
single AS (SELECT brand, product_class, model, count(*) AS n FROM groups GROUP BY ALL),
pairs AS (
  SELECT a.brand, a.product_class AS product_class_a, a.model AS model_a, b.product_class AS product_class_b,
    b.model AS model_b, count(*) AS baskets
  FROM groups a JOIN groups b USING (brand, ticket_id)
  WHERE a.product_class < b.product_class OR (a.product_class = b.product_class AND a.model < b.model)
  GROUP BY ALL
)
SELECT p.*, a.n AS baskets_a, b.n AS baskets_b, CAST(p.baskets * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN totals t USING (brand)
JOIN single a ON a.brand = p.brand AND a.product_class = p.product_class_a AND a.model = p.model_a
JOIN single b ON b.brand = p.brand AND b.product_class = p.product_class_b AND b.model = p.model_b
"""

RESTATE_LATE_HOURS_SQL = _with("""
, named AS (
  SELECT 'brand' AS source, brand AS name, * FROM lines UNION ALL SELECT 'country', country, * FROM lines
), timed AS (
  SELECT *, date_trunc('hour', sale_ts) AS hour,
    arrival_ts >= date_trunc('hour', sale_ts) + INTERVAL 70 MINUTE AS late FROM named
)
SELECT source, hour, name, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
  CAST(sum(price) FILTER (WHERE NOT late) AS DECIMAL(18, 2)) AS revenue_at_close, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM timed GROUP BY source, hour, name HAVING count(*) FILTER (WHERE late) > 0
""")

# Every line is put into each of the 120 windows that hold it, and windows overwrite one another in the order of their end.
LIVE_KPI_TABLES_SQL = "WITH " + LIVE_TICKET_CTES + """
, placed AS (
  SELECT *, {'a': sale_ts, 'b': ticket_id, 'c': item_pos, 'd': topic_partition, 'e': msg_offset} AS place FROM lines
), windowed AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, sale_ts) + k * INTERVAL 30 SECOND AS window_end FROM placed, range(1, 121) AS t(k)
), store_windows AS (
  SELECT store_id, window_end, max(sale_ts) AS last_sale_ts, sum(price) AS revenue, unnest(arg_min(
    {'brand': brand, 'section': section, 'country': country, 'store_region': store_region, 'sales_zone': sales_zone}, place))
  FROM windowed GROUP BY store_id, window_end
), product_windows AS (
  SELECT brand, model, product_class, window_end, max(sale_ts) AS last_sale_ts, count(*) AS units
  FROM windowed GROUP BY brand, model, product_class, window_end
), color_windows AS (
  SELECT color, window_end, max(sale_ts) AS last_sale_ts, count(*) AS units FROM windowed GROUP BY color, window_end
), results AS (
  SELECT 'store' AS source, * FROM store_windows
  QUALIFY row_number() OVER (PARTITION BY brand, store_id ORDER BY window_end DESC) = 1
  UNION ALL BY NAME SELECT 'product' AS source, date_trunc('hour', last_sale_ts) AS hour, * FROM product_windows
  QUALIFY row_number() OVER (PARTITION BY hour, brand, model, product_class ORDER BY window_end DESC) = 1
  UNION ALL BY NAME SELECT 'color' AS source, date_trunc('hour', last_sale_ts) AS hour, * FROM color_windows
  QUALIFY row_number() OVER (PARTITION BY hour, color ORDER BY window_end DESC) = 1
  UNION ALL BY NAME SELECT 'brand' AS source, date_trunc('hour', sale_ts) AS hour, brand, max(sale_ts) AS last_sale_ts,
    sum(price) AS revenue FROM lines GROUP BY ALL
  UNION ALL BY NAME SELECT 'country' AS source, date_trunc('hour', sale_ts) AS hour, country,
    arg_min(sales_zone, place) AS sales_zone, max(sale_ts) AS last_sale_ts, sum(price) AS revenue FROM placed GROUP BY ALL
)
SELECT source, hour, brand, store_id, section, country, store_region, sales_zone, model, product_class, color, window_end,
  last_sale_ts, CAST(revenue AS DECIMAL(18, 2)) AS revenue, units FROM results
"""

_AT_END_SQL = ENRICH_LIVE_DIMENSIONS_SQL
for _time in ("p.arrival_ts", "i.arrival_ts"):
    _AT_END_SQL = _AT_END_SQL.replace(f"AND (v.ts IS NULL OR v.ts <= {_time})", "")

STORE_ATTRIBUTE_DRIFT_SQL = f"""
WITH paired AS (
  SELECT store_id, price, a IS NOT NULL AS in_a, e IS NOT NULL AS in_e,
    in_a AND in_e AND (a.brand, a.section, a.country, a.store_region, a.sales_zone)
      IS DISTINCT FROM (e.brand, e.section, e.country, e.store_region, e.sales_zone) AS store_changed,
    in_a AND in_e AND (a.profit, a.color, a.size_label, a.product_name, a.model, a.product_class)
      IS DISTINCT FROM (e.profit, e.color, e.size_label, e.product_name, e.model, e.product_class) AS product_changed
  FROM (SELECT topic_partition, msg_offset, item_pos, store_id, price, x AS a FROM ({ENRICH_LIVE_DIMENSIONS_SQL}) x)
  FULL JOIN (SELECT topic_partition, msg_offset, item_pos, store_id, price, x AS e FROM ({_AT_END_SQL}) x)
  USING (topic_partition, msg_offset, item_pos, store_id, price)
)
SELECT store_id, count(*) FILTER (WHERE in_a) AS lines_at_arrival, count(*) FILTER (WHERE in_e) AS lines_at_end,
  count(*) FILTER (WHERE store_changed) AS store_changed, count(*) FILTER (WHERE product_changed) AS product_changed,
  count(*) FILTER (WHERE store_changed OR product_changed OR in_a <> in_e) AS drifted_lines,
  CAST(coalesce(sum(price) FILTER (WHERE store_changed OR product_changed OR in_a <> in_e), 0) AS DECIMAL(18, 2)) AS drifted_revenue
FROM paired GROUP BY store_id
"""

REFERENCE_SQL.update({
    "daily_sales_cube": DAILY_SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "restate_late_hours": RESTATE_LATE_HOURS_SQL,
    "live_kpi_tables": LIVE_KPI_TABLES_SQL,
    "store_attribute_drift": STORE_ATTRIBUTE_DRIFT_SQL,
})

# Every refused item is tried after each edit of its store or product that follows its arrival.
_RECOVERY_CTES = LIVE_TICKET_CTES.replace("WHERE c.reason IS NULL\n", "WHERE c.status IS NULL\n", 1).replace(
    "WHERE regexp_full_match(i.price_text", "WHERE i.reason IS NULL AND regexp_full_match(i.price_text", 1) + r"""
, refused AS (
  SELECT i.*, CAST(i.price_text AS DECIMAL(18, 2)) AS price,
    coalesce(i.reason, CASE WHEN coalesce(r.known_fields, 0) = 0 THEN 'unknown_product' ELSE 'incomplete_dimension' END) AS why
  FROM items i LEFT JOIN product_rows r USING (topic_partition, msg_offset, item_pos)
  WHERE regexp_full_match(i.price_text, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(i.price_text AS DECIMAL(18, 2)) IS NOT NULL
    AND NOT EXISTS (FROM lines l WHERE (l.topic_partition, l.msg_offset, l.item_pos) = (i.topic_partition, i.msg_offset, i.item_pos))
), tries AS (
  SELECT DISTINCT topic_partition, msg_offset, item_pos, store_id, product_id, e.update_ts AS tried_ts
  FROM refused JOIN edits e ON e.hkey IN (CAST(store_id AS VARCHAR), product_id) AND e.update_ts > arrival_ts
), found AS (
  SELECT t.topic_partition, t.msg_offset, t.item_pos, t.tried_ts, v.field, v.value
  FROM tries t JOIN versions v ON (v.ts IS NULL OR v.ts <= t.tried_ts) AND (
    (v.hkey = CAST(t.store_id AS VARCHAR) AND v.field IN ('cadena', 'sexo', 'pais', 'region', 'zona'))
    OR (v.hkey = t.product_id AND v.field IN ('ben', 'color', 'talla', 'nombre', 'modelo', 'clase')))
  QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.msg_offset, t.item_pos, t.tried_ts, v.field ORDER BY v.seq DESC) = 1
), states AS (
  SELECT topic_partition, msg_offset, item_pos, tried_ts, count(value) AS known,
""" + ",\n".join(f"    max(value) FILTER (WHERE field = '{field}') AS {column}" for field, column in (
    ("cadena", "brand"), ("sexo", "section"), ("pais", "country"), ("region", "store_region"), ("zona", "sales_zone"), ("ben", "ben"),
    ("color", "color"), ("talla", "size_label"), ("nombre", "product_name"), ("modelo", "model"), ("clase", "product_class"))) + r"""
  FROM found GROUP BY ALL
), recovered AS (
  SELECT r.topic_partition, r.msg_offset, r.item_pos, r.why AS reason, s.tried_ts AS recovered_ts, r.arrival_ts, r.ticket_id,
    r.ticket_id * 10 + r.item_pos AS line_id, r.sale_ts, r.payment_method, r.store_id, s.brand, s.section, s.country,
    s.store_region, s.sales_zone, r.product_id, r.price, CAST(s.ben AS DECIMAL(18, 2)) AS profit, s.color, s.size_label,
    s.product_name, s.model, s.product_class
  FROM refused r JOIN states s USING (topic_partition, msg_offset, item_pos)
  WHERE s.known = 11 AND regexp_full_match(s.ben, '-?[0-9]+(\.[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY r.topic_partition, r.msg_offset, r.item_pos ORDER BY s.tried_ts) = 1
)
"""

REPROCESS_QUARANTINE_SQL = "WITH " + _RECOVERY_CTES + "SELECT * FROM recovered"

SETTLE_DAILY_SALES_SQL = "WITH " + _RECOVERY_CTES + """
, both_kinds AS (
  SELECT 'live' AS kind, * FROM lines UNION ALL BY NAME SELECT 'recovered' AS kind, * EXCLUDE (reason, recovered_ts) FROM recovered
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id, item_pos ORDER BY arrival_ts, topic_partition, msg_offset) = 1 AS counts FROM both_kinds
)
SELECT CAST(sale_ts AS DATE) AS day, store_id, count(*) FILTER (WHERE counts) AS sales,
  CAST(coalesce(sum(price) FILTER (WHERE kind = 'live'), 0) AS DECIMAL(18, 2)) AS live_revenue,
  CAST(coalesce(sum(price) FILTER (WHERE kind = 'recovered'), 0) AS DECIMAL(18, 2)) AS recovered_revenue,
  CAST(coalesce(sum(price) FILTER (WHERE NOT counts), 0) AS DECIMAL(18, 2)) AS repeated_revenue,
  CAST(coalesce(sum(price) FILTER (WHERE counts), 0) AS DECIMAL(18, 2)) AS final_revenue
FROM marked GROUP BY ALL
"""

REFERENCE_SQL["reprocess_quarantine"] = REPROCESS_QUARANTINE_SQL
REFERENCE_SQL["settle_daily_sales"] = SETTLE_DAILY_SALES_SQL

CONFORM_LOOKUP_VALUES_SQL = _with(r"""
, counted AS (
  SELECT field, value, count(*) AS keys, lower(regexp_replace(value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS plain
  FROM hash WHERE field IN ('cadena', 'sexo', 'pais', 'region', 'zona', 'color', 'talla', 'modelo', 'clase') GROUP BY field, value
), spelled AS (
  SELECT *, first_value(value) OVER (PARTITION BY field, plain ORDER BY keys DESC, value) AS preferred FROM counted
), carried AS (
  SELECT price, unnest([{'field': 'cadena', 'value': brand}, {'field': 'sexo', 'value': section}, {'field': 'pais', 'value': country},
    {'field': 'region', 'value': store_region}, {'field': 'zona', 'value': sales_zone}, {'field': 'color', 'value': color},
    {'field': 'talla', 'value': size_label}, {'field': 'modelo', 'value': model}, {'field': 'clase', 'value': product_class}], recursive := true)
  FROM lines
)
SELECT s.field, s.value, s.preferred, s.keys, count(c.price) AS lines, CAST(coalesce(sum(c.price), 0) AS DECIMAL(18, 2)) AS revenue
FROM spelled s LEFT JOIN carried c USING (field, value) WHERE s.value <> s.preferred GROUP BY ALL
""")

REFERENCE_SQL["conform_lookup_values"] = CONFORM_LOOKUP_VALUES_SQL
