"""DuckDB reference queries for the incremental jobs. Each computes the expected result as a full rebuild."""

from tillstar.plans.mart.sql import FULL_ORDER_KEY, PROMOTION, mean

ORDER_FACT_MERGE = f"""
SELECT order_id, customer_id, order_date, sum(sales)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity,
       sum(return_q)::BIGINT AS return_q, round({mean("net_sales")})::INT AS net_sales,
       round({mean("shipping_fee")})::INT AS shipping_fee, round({mean("total")})::INT AS total,
       {PROMOTION} AS promotion,
       max(1 + (loaded_at >= '2024-07-01')::INT + (loaded_at >= '2024-12-01')::INT) AS last_load
FROM order_lines WHERE {FULL_ORDER_KEY} GROUP BY ALL
"""

LATEST_ORDER_LINES = f"""
SELECT order_id, customer_id, order_date, sku_id, sales, quantity, return_q, net_sales, shipping_fee, total,
       line_id, loaded_at, count(DISTINCT line_id) OVER line AS versions
FROM order_lines WHERE {FULL_ORDER_KEY} AND sku_id IS NOT NULL
WINDOW line AS (PARTITION BY order_id, customer_id, order_date, sku_id)
QUALIFY row_number() OVER (line ORDER BY loaded_at DESC, line_id DESC) = 1
"""

DAILY_SKU_SALES_REFRESH = """
SELECT order_date, sku_id, count(*) AS lines, coalesce(sum(sales), 0)::BIGINT AS gross_sales,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(return_q), 0)::BIGINT AS returned_units,
       if(max(max(loaded_at)) OVER (PARTITION BY date_trunc('month', order_date)) < '2024-12-01', 1, 2) AS written_by
FROM order_lines WHERE total > 0 AND order_date IS NOT NULL AND sku_id IS NOT NULL GROUP BY order_date, sku_id
"""

POST_ARCHIVE_MERGE = """
SELECT coalesce(influencer, '') AS influencer, caption, last(created ORDER BY captured_at, sighting_id) AS created,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT sighting_id) AS sightings
FROM scraped_posts WHERE caption <> '' GROUP BY ALL
"""
