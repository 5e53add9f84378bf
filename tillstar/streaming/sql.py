"""DuckDB reference queries that compute each streaming job's expected final table from its full input."""

from tillstar.plans.mart.sql import (
    FULL_ORDER_KEY,
    INCOMPLETE,
    PROMOTION,
    TOO_LONG,
    mean,
)

STREAM_SKU_DIMENSION = f"""
SELECT * FROM stored_skus UNION ALL (
    SELECT sku_id, sku_name, brand, item_id FROM product_sheet ANTI JOIN stored_skus USING (sku_id)
    WHERE NOT {INCOMPLETE} AND NOT {TOO_LONG}
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY uploaded_at, row_id) = 1)
"""

STREAM_ORDER_TOTALS = f"""
SELECT order_id, customer_id, order_date, count(*) AS lines, sum(sales)::BIGINT AS sales,
       sum(quantity)::BIGINT AS quantity, round({mean("total")})::INT AS total, {PROMOTION} AS promotion
FROM (SELECT DISTINCT * FROM order_lines) WHERE {FULL_ORDER_KEY} GROUP BY ALL
"""

STREAM_DAILY_BRAND_SALES = """
SELECT order_date, sku_brand, count(*) FILTER (NOT late) AS lines,
       coalesce(sum(sales) FILTER (NOT late), 0)::BIGINT AS gross_sales, count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0)::BIGINT AS late_sales
FROM (SELECT DISTINCT *, loaded_at::DATE - order_date > 7 AS late FROM order_lines) LEFT JOIN stored_skus USING (sku_id)
WHERE total > 0 AND order_date IS NOT NULL GROUP BY ALL
"""

STREAM_LINES_AWAITING_SKU = f"""
WITH listings AS (SELECT sku_id, min(uploaded_at) AS listed_at FROM product_sheet WHERE NOT {INCOMPLETE} GROUP BY ALL)
SELECT DISTINCT line_id, sku_id, if(listed_at <= loaded_at + INTERVAL 14 DAYS, 'released', 'expired') AS status,
       if(status = 'released', greatest(loaded_at, listed_at), NULL) AS released_at
FROM order_lines ANTI JOIN stored_skus USING (sku_id) LEFT JOIN listings USING (sku_id) WHERE sku_id IS NOT NULL
"""
