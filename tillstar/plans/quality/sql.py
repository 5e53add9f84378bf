"""DuckDB reference queries that compute the expected results of the data quality checks."""

from tillstar.plans.mart.sql import FULL_ORDER_KEY, PROMOTION

PRIMARY_KEY_VIOLATIONS = f"""
SELECT order_id, customer_id, order_date, sku_id, count(*) AS row_count, count(DISTINCT line_id) AS line_ids,
       NOT {FULL_ORDER_KEY} OR sku_id IS NULL AS has_null
FROM order_lines GROUP BY order_id, customer_id, order_date, sku_id HAVING row_count > 1 OR has_null
"""

FOREIGN_KEY_VIOLATIONS = """
SELECT * FROM (
    SELECT DISTINCT line_id, order_id, order_date, sku_id,
           order_date IS NOT NULL AND order_date NOT IN (SELECT date_id FROM stored_dates) AS unknown_date,
           sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM stored_skus) AS unknown_sku
    FROM order_lines)
WHERE unknown_date OR unknown_sku
"""

EXCLUDE_SEEN_VALUES = f"""
WITH seen AS (SELECT * FROM order_lines WHERE loaded_at < '2024-07-01' AND {FULL_ORDER_KEY})
SELECT line_id, order_id, customer_id, order_date, sku_id FROM order_lines
WHERE loaded_at >= '2024-07-01' AND order_id NOT IN (SELECT order_id FROM seen)
  AND customer_id NOT IN (SELECT customer_id FROM seen) AND order_date NOT IN (SELECT order_date FROM seen)
"""

AMBIGUOUS_ORDERS = """
WITH fanning AS (
    SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, order_date FROM order_lines)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_id, customer_id HAVING count(*) > 1)
SELECT * FROM (
    SELECT order_id, count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT order_date) AS dates,
           count(DISTINCT net_sales) AS net_sales_values, count(DISTINCT shipping_fee) AS shipping_values,
           count(DISTINCT total) AS total_values, order_id IN (FROM fanning) AS fans_out
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE fans_out OR greatest(customers, dates, net_sales_values, shipping_values, total_values) > 1
"""

LATE_ARRIVAL_REPORT = """
SELECT order_date, count(*) AS lines, count(*) FILTER (delay > 1) AS late_lines,
       coalesce(sum(sales) FILTER (delay <= 1), 0)::BIGINT AS sales_by_day_1,
       coalesce(sum(sales) FILTER (delay <= 7), 0)::BIGINT AS sales_by_day_7,
       coalesce(sum(sales) FILTER (delay <= 30), 0)::BIGINT AS sales_by_day_30,
       coalesce(sum(sales), 0)::BIGINT AS gross_sales, max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, loaded_at::DATE - order_date AS delay FROM order_lines)
WHERE total > 0 AND order_date IS NOT NULL GROUP BY order_date
"""

FACT_RECONCILIATION = f"""
WITH orders AS (
    SELECT order_date, coalesce(sum(sales), 0) AS gross, coalesce({PROMOTION}, 0) AS implied,
           coalesce(sum(sales) FILTER (total > 0), 0) AS paid, count(*) FILTER (total > 0) AS paid_lines
    FROM order_lines WHERE {FULL_ORDER_KEY} GROUP BY order_id, customer_id, order_date)
SELECT date_trunc('month', order_date)::DATE AS order_month, sum(gross)::BIGINT AS gross_sales,
       sum(gross - paid)::BIGINT AS unpaid_sales, sum(implied * least(paid_lines, 1))::BIGINT AS promotion,
       sum(implied * greatest(paid_lines - 1, 0))::BIGINT AS excess_deduction,
       sum(paid - implied * paid_lines)::BIGINT AS line_sales
FROM orders GROUP BY ALL
"""
