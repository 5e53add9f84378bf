"""DuckDB reference queries for the mart jobs' expected results. Facts use plain joins of lines and orders."""

from tillstar.plans.intake.sql import missing

INCOMPLETE = missing("sku_id", "sku_name", "brand", "item_id", "category")
TOO_LONG = "(length(sku_id) > 20 OR length(sku_name) > 255 OR length(brand) > 10 OR length(item_id) > 20)"
FULL_ORDER_KEY = (
    "(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL)"
)


def mean(column: str) -> str:
    """Return SQL for the mean of an integer column as an exact decimal with four places."""
    total = f"sum({column})"
    count = f"count({column})"
    return f"(({total} * 20000 + sign({total}) * {count}) // (2 * {count}))::BIGINT * 0.0001"


PROMOTION = (
    f"round(sum(sales)::BIGINT + {mean('shipping_fee')} - {mean('total')})::BIGINT"
)

ORDER_PROMOTION = f"""
SELECT order_id, customer_id, order_date, count(*) AS lines, {PROMOTION} AS promotion FROM order_lines GROUP BY ALL
"""

_CALENDAR_COLUMNS = """date_id, year(date_id)::INT AS date_year, month(date_id)::INT AS date_month,
       strftime(date_id, '%b') AS date_monthname, day(date_id)::INT AS date_day,
       strftime(date_id, '%a') AS date_dayname"""

DIM_DATE_LOAD = f"""
SELECT * FROM stored_dates UNION ALL
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT DATE '2024-01-01' + range::INT AS date_id FROM range(731)) ANTI JOIN stored_dates USING (date_id)
"""

CALENDAR_BACKFILL = f"""
WITH days AS (
    SELECT y, make_date(y, 1, 1) + range::INT AS date_id
    FROM (SELECT DISTINCT year(order_date) AS y FROM order_lines), range(366))
SELECT {_CALENDAR_COLUMNS} FROM days ANTI JOIN stored_dates USING (date_id) WHERE year(date_id) = y
"""

DIM_SKU_LOAD = f"""
SELECT * FROM stored_skus UNION ALL (
    SELECT sku_id, sku_name, brand, item_id FROM product_sheet ANTI JOIN stored_skus USING (sku_id)
    WHERE NOT {INCOMPLETE} AND NOT {TOO_LONG} QUALIFY count(*) OVER (PARTITION BY sku_id) = 1)
"""

PRODUCT_ROW_OUTCOMES = f"""
WITH settled AS (
    SELECT row_id, sku_id, CASE
        WHEN {INCOMPLETE} THEN 'incomplete'
        WHEN {TOO_LONG} THEN 'too_long'
        WHEN sku_name = old_name AND brand = old_brand AND item_id = old_item THEN 'known_same'
        WHEN old_id IS NOT NULL THEN 'known_changed' END AS early
    FROM product_sheet LEFT JOIN stored_skus old(old_id, old_name, old_brand, old_item) ON sku_id = old_id)
SELECT row_id, sku_id, coalesce(early, if(count(*) OVER (PARTITION BY sku_id, early) > 1, 'repeated', 'new')) AS outcome
FROM settled
"""

SKU_DIMENSION_UPSERT = f"""
WITH newest AS (
    SELECT sku_id, sku_name, brand AS sku_brand, item_id FROM product_sheet WHERE NOT {INCOMPLETE} AND NOT {TOO_LONG}
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY uploaded_at DESC, row_id DESC) = 1)
SELECT n.*, CASE
    WHEN s.sku_id IS NULL THEN 'inserted'
    WHEN n.sku_name = s.sku_name AND n.sku_brand = s.sku_brand AND n.item_id = s.item_id THEN 'unchanged'
    ELSE 'updated' END AS action
FROM newest n LEFT JOIN stored_skus s ON n.sku_id = s.sku_id
UNION ALL SELECT *, 'unchanged' FROM stored_skus ANTI JOIN newest USING (sku_id)
"""

SKU_HISTORY = f"""
WITH uploads AS (
    SELECT * FROM product_sheet WHERE NOT {INCOMPLETE}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sku_id, uploaded_at)),
starts AS (
    SELECT * FROM uploads
    QUALIFY [sku_name, brand, item_id]
        IS DISTINCT FROM lag([sku_name, brand, item_id]) OVER (PARTITION BY sku_id ORDER BY uploaded_at))
SELECT sku_id, (row_number() OVER timeline)::INT AS version, sku_name, brand AS sku_brand, item_id,
       uploaded_at AS valid_from, lead(uploaded_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY sku_id ORDER BY uploaded_at)
"""

ATTACH_PROMOTION = f"""
SELECT l.*, promotion FROM order_lines l LEFT JOIN ({ORDER_PROMOTION}) USING (order_id, customer_id, order_date)
"""

_LINE_ORDER_PAIRS = f"""
SELECT l.*, o.promotion, o.order_date = l.order_date AS own_order
FROM order_lines l LEFT JOIN ({ORDER_PROMOTION}) o
    ON if(l.order_date IS NULL, NULL, l.order_id) = o.order_id AND l.customer_id = o.customer_id
"""


def _validated_line_fact_sql(date_table: str, sku_table: str) -> str:
    return f"""
SELECT order_id, customer_id, order_date, sku_id, sales - promotion AS net, quantity, return_q, line_id, own_order,
       (promotion / count(*) OVER (PARTITION BY order_id))::FLOAT AS share,
       NOT {FULL_ORDER_KEY} OR sku_id IS NULL AS null_key,
       {FULL_ORDER_KEY} AND count(sku_id) OVER (PARTITION BY order_id, customer_id, order_date, sku_id) > 1
           AS repeated_key,
       order_date IS NOT NULL AND order_date NOT IN (SELECT date_id FROM {date_table}) AS unknown_date,
       sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM {sku_table}) AS unknown_sku,
       net IS DISTINCT FROM try_cast(net AS INT) AS overflow
FROM ({_LINE_ORDER_PAIRS}) WHERE total > 0
"""


def _validated_order_fact_sql(
    date_table: str, lines_with_promotion: str = _LINE_ORDER_PAIRS
) -> str:
    return f"""
SELECT *, NOT {FULL_ORDER_KEY} AS null_key, false AS repeated_key,
       order_date IS NOT NULL AND order_date NOT IN (SELECT date_id FROM {date_table}) AS unknown_date,
       sales IS DISTINCT FROM try_cast(sales AS INT) OR quantity IS DISTINCT FROM try_cast(quantity AS SMALLINT)
           OR return_q IS DISTINCT FROM try_cast(return_q AS SMALLINT) AS overflow
FROM (
    SELECT order_id, customer_id, order_date, sum(sales) AS sales, sum(quantity) AS quantity, sum(return_q) AS return_q,
           round({mean("net_sales")})::INT AS net_sales, round({mean("shipping_fee")})::INT AS shipping_fee,
           round({mean("total")})::INT AS total, avg(promotion)::FLOAT AS promotion
    FROM ({lines_with_promotion}) GROUP BY ALL)
"""


def _line_fact(date_table: str, sku_table: str) -> str:
    return f"""
SELECT order_id, customer_id, order_date, sku_id, net::INT AS sales, quantity, return_q, share AS promotion
FROM ({_validated_line_fact_sql(date_table, sku_table)}) WHERE NOT (null_key OR repeated_key OR unknown_date OR unknown_sku OR overflow)
"""


def _order_fact(date_table: str, lines_with_promotion: str = _LINE_ORDER_PAIRS) -> str:
    return f"""
SELECT order_id, customer_id, order_date, sales::INT AS sales, quantity::SMALLINT AS quantity,
       return_q::SMALLINT AS return_q, net_sales, shipping_fee, total, promotion
FROM ({_validated_order_fact_sql(date_table, lines_with_promotion)}) WHERE NOT (null_key OR unknown_date OR overflow)
"""


SALES_BY_SKU_LOAD = _line_fact("stored_dates", "stored_skus")
TOTAL_BY_ORDER_LOAD = _order_fact("stored_dates")
TOTAL_BY_ORDER_CORRECTED = _order_fact("stored_dates", ATTACH_PROMOTION)

SALES_LOAD_GATE = f"""
WITH counts AS (
    SELECT 'sales_by_sku' AS table_name,
           coalesce(count_if(COLUMNS('null_key|repeated_key|unknown_date|unknown_sku|overflow')), 0)::BIGINT
    FROM ({_validated_line_fact_sql("stored_dates", "stored_skus")})
    UNION ALL BY NAME
    SELECT 'total_by_order' AS table_name,
           coalesce(count_if(COLUMNS('null_key|repeated_key|unknown_date|overflow')), 0)::BIGINT
    FROM ({_validated_order_fact_sql("stored_dates")}))
SELECT table_name, check_name, bad_rows, max(bad_rows) OVER () = 0 AS published
FROM counts UNPIVOT (bad_rows FOR check_name IN (null_key, repeated_key, unknown_date, unknown_sku, overflow))
"""

REFRESH_MART_RESTART = f"""
WITH dim_date AS ({DIM_DATE_LOAD}), dim_sku AS ({DIM_SKU_LOAD})
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT date_id) AS key_count, NULL::BIGINT AS sales
FROM dim_date
UNION ALL SELECT 'dim_sku', count(*), count(DISTINCT sku_id), NULL FROM dim_sku
UNION ALL
SELECT 'sales_by_sku', count(*), count(DISTINCT (order_id, customer_id, order_date, sku_id)), sum(sales)::BIGINT
FROM ({_line_fact("dim_date", "dim_sku")})
UNION ALL SELECT 'total_by_order', count(*), count(DISTINCT (order_id, customer_id, order_date)), sum(sales)::BIGINT
FROM ({_order_fact("dim_date")})
"""

MART_QUARANTINE_SUMMARY = f"""
WITH dim_date AS ({DIM_DATE_LOAD}), dim_sku AS ({DIM_SKU_LOAD}),
flags AS (
    SELECT 'dim_sku' AS table_name, {TOO_LONG} AS too_long,
           NOT too_long AND sku_id NOT IN (SELECT sku_id FROM stored_skus)
               AND count(*) OVER (PARTITION BY sku_id, too_long) > 1 AS repeated_key
    FROM product_sheet WHERE NOT {INCOMPLETE}
    UNION ALL BY NAME
    SELECT 'sales_by_sku' AS table_name, * REPLACE (overflow AND own_order AS overflow)
    FROM ({_validated_line_fact_sql("dim_date", "dim_sku")})
    UNION ALL BY NAME SELECT 'total_by_order' AS table_name, * FROM ({_validated_order_fact_sql("dim_date")}))
SELECT table_name, reason, count(*) AS row_count
FROM flags UNPIVOT (failed FOR reason IN (too_long, null_key, repeated_key, unknown_date, unknown_sku, overflow))
WHERE failed GROUP BY ALL
"""

SALES_BY_SKU_ALLOCATED = f"""
WITH paid AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM ({ATTACH_PROMOTION}) WHERE total > 0)
SELECT line_id, order_id, customer_id, order_date, sku_id,
       (2 * (paid.sales * n - paid.promotion) + sign(paid.sales * n - paid.promotion) * n) // (2 * n) AS sales,
       quantity, return_q, (paid.promotion / n)::FLOAT AS promotion
FROM paid
"""


def _normalized_id_sql(column: str) -> str:
    """Return SQL to normalize Latin and Thai ids. Strips only Latin accents, as DuckDB would drop Thai marks too."""
    chars = f"[if(unicode(c) < 880, strip_accents(c), c) FOR c IN regexp_extract_all({column}, '(?s).')]"
    return f"if({column} = '', '', lower(array_to_string({chars}, '')))"


SALES_LOAD_CASE_BLIND = f"""
WITH blind AS (
    SELECT * REPLACE ({", ".join(f"{_normalized_id_sql(name)} AS {name}" for name in ("order_id", "customer_id", "sku_id"))})
    FROM order_lines),
known AS (SELECT sku_id AS spelt, {_normalized_id_sql("sku_id")} AS key FROM stored_skus),
added AS (
    SELECT sku_id AS spelt, {_normalized_id_sql("sku_id")} AS key FROM product_sheet
    WHERE NOT {INCOMPLETE} AND NOT {TOO_LONG} QUALIFY count(*) OVER (PARTITION BY key) = 1),
skus AS (
    SELECT key AS sku_id, min(spelt) AS dim_sku_id
    FROM (FROM known UNION ALL FROM added ANTI JOIN known USING (key)) GROUP BY key)
SELECT l.order_id, l.customer_id, l.order_date, l.sku_id, dim_sku_id, net::INT AS sales, l.quantity, l.return_q,
       share AS promotion
FROM ({_validated_line_fact_sql("stored_dates", "skus").replace("order_lines", "blind")})
    JOIN skus USING (sku_id) JOIN order_lines l USING (line_id)
WHERE NOT (null_key OR repeated_key OR unknown_date OR overflow)
"""


def build_line_fact_sql(
    line_table: str, date_table: str = "stored_dates", sku_table: str = "stored_skus"
) -> str:
    return _line_fact(date_table, sku_table).replace("order_lines", line_table)


def build_order_fact_sql(line_table: str, date_table: str = "stored_dates") -> str:
    return _order_fact(date_table).replace("order_lines", line_table)
