"""DuckDB reference queries that define the expected results of the table transfers."""

from tillstar.plans.mart.sql import (
    DIM_DATE_LOAD,
    DIM_SKU_LOAD,
    build_line_fact_sql,
    build_order_fact_sql,
)

EXTRACT_PREVIEW = "SELECT * FROM stored_skus ORDER BY sku_id LIMIT 5"

ORDER_LINES_EXPORT_AUDIT = r"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count, 12 AS column_count,
       count(*) FILTER (coalesce(customer_id, '') = '') AS null_customers,
       count(DISTINCT nullif(customer_id, '')) AS customers, coalesce(sum(sales), 0)::BIGINT AS sales,
       max(loaded_at) AS last_loaded_at
FROM order_lines WHERE NOT regexp_matches(concat(order_id, customer_id, sku_id), '[\r\n]') GROUP BY ALL
"""

DATABASE_STAGING_APPEND = """
SELECT * EXCLUDE (line_id, loaded_at) FROM order_lines
WHERE (length(order_id) > 20 OR length(customer_id) > 255 OR length(sku_id) > 20) IS NOT TRUE
"""

DATABASE_MART_PUBLISH = f"""
WITH lines AS (
    FROM order_lines WHERE (length(order_id) > 20 OR length(customer_id) > 255 OR length(sku_id) > 20) IS NOT TRUE),
dates AS (FROM stored_dates WHERE (length(date_monthname) > 5 OR length(date_dayname) > 5) IS NOT TRUE),
skus AS (
    FROM stored_skus
    WHERE (length(sku_id) > 20 OR length(sku_name) > 255 OR length(sku_brand) > 10 OR length(item_id) > 20)
        IS NOT TRUE),
dim_date AS ({DIM_DATE_LOAD.replace("stored_dates", "dates")}),
dim_sku AS ({DIM_SKU_LOAD.replace("stored_skus", "skus")}),
published AS (
    SELECT 'dim_date' AS table_name, date_id AS order_date FROM dim_date
    UNION ALL BY NAME SELECT 'dim_sku' AS table_name FROM dim_sku
    UNION ALL BY NAME SELECT 'sales_by_sku' AS table_name, * FROM ({build_line_fact_sql("lines", "dim_date", "dim_sku")})
    UNION ALL BY NAME SELECT 'total_by_order' AS table_name, * FROM ({build_order_fact_sql("lines", "dim_date")}))
SELECT table_name, date_trunc('month', order_date)::DATE AS month_start, count(*) AS row_count,
       sum(sales)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity
FROM published GROUP BY ALL
"""

SALES_FACT_CHANGES = f"""
WITH earlier AS (FROM order_lines WHERE loaded_at < '2024-12-01')
SELECT order_id, customer_id, order_date, sku_id,
       CASE WHEN o.sku_id IS NULL THEN 'insert' WHEN n.sku_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.sales AS old_sales, n.sales AS new_sales, o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.return_q AS old_return_q, n.return_q AS new_return_q, o.promotion AS old_promotion,
       n.promotion AS new_promotion
FROM ({build_line_fact_sql("earlier")}) o
    FULL JOIN ({build_line_fact_sql("order_lines")}) n USING (order_id, customer_id, order_date, sku_id)
WHERE o IS DISTINCT FROM n
"""

# Reads the mart's four tables in their pre-export state.
DASHBOARD = r"""
WITH dates AS (FROM dim_date WHERE NOT regexp_matches(concat(date_monthname, date_dayname), '[\r\n]')),
skus AS (
    SELECT nullif(sku_id, '') AS listed, nullif(sku_brand, '') AS brand FROM dim_sku
    WHERE NOT regexp_matches(concat(sku_id, sku_name, sku_brand, item_id), '[\r\n]')),
months AS (
    SELECT date_year AS year, date_month AS month, count(*) AS month_orders, sum(total) AS month_total
    FROM total_by_order LEFT JOIN dates ON order_date = date_id
    WHERE NOT regexp_matches(concat(order_id, customer_id), '[\r\n]') GROUP BY ALL)
SELECT date_year, date_month, brand AS sku_brand, count(*) AS lines,
       count(*) FILTER (date_id IS NULL OR listed IS NULL) AS orphan_lines,
       count(DISTINCT nullif(order_id, '')) AS orders, coalesce(sum(sales), 0)::BIGINT AS sales,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(return_q), 0)::BIGINT AS return_q,
       coalesce(max(month_orders), 0) AS month_orders, coalesce(max(month_total), 0)::BIGINT AS month_total
FROM sales_by_sku LEFT JOIN dates ON order_date = date_id LEFT JOIN skus ON sku_id = listed
    LEFT JOIN months ON date_year IS NOT DISTINCT FROM year AND date_month IS NOT DISTINCT FROM month
WHERE NOT regexp_matches(concat(order_id, customer_id, sku_id), '[\r\n]') GROUP BY ALL
"""
