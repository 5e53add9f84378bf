"""DuckDB reference queries that define the expected results of the exact (non-approximate) reports."""

from tillstar.plans.intake.sql import missing
from tillstar.plans.mart.sql import FULL_ORDER_KEY, PROMOTION, SALES_BY_SKU_LOAD, mean

PAID_LINES_CTE = "paid AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM order_lines WHERE total > 0)"
_GROSS_SALES_AGG = "coalesce(sum(sales), 0)::BIGINT AS gross_sales"
_UNITS_AGG = "coalesce(sum(quantity), 0)::BIGINT AS units"
_BASKETS_CTE = f"{PAID_LINES_CTE}, members AS (SELECT DISTINCT order_id, sku_id FROM paid WHERE (order_id || sku_id) IS NOT NULL)"

SALES_SUMMARY = f"""
SELECT date_year, date_month, sku_brand, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(sales)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity, sum(return_q)::BIGINT AS return_q,
       sum(promotion::DOUBLE) AS promotion
FROM ({SALES_BY_SKU_LOAD}) JOIN stored_dates ON order_date = date_id JOIN stored_skus USING (sku_id) GROUP BY ALL
"""

SALES_DRILLDOWN = f"""
WITH {PAID_LINES_CTE}
SELECT (2 - grouping(date_year) - grouping(date_month))::INT AS time_level,
       (2 - grouping(sku_brand) - grouping(item_id))::INT AS product_level, date_year, date_month, sku_brand, item_id,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       {_GROSS_SALES_AGG}, {_UNITS_AGG}
FROM paid JOIN stored_dates ON order_date = date_id JOIN stored_skus USING (sku_id)
GROUP BY ROLLUP (date_year, date_month), ROLLUP (sku_brand, item_id) HAVING lines > 0
"""

DAILY_SALES_TREND = f"""
WITH {PAID_LINES_CTE},
sold AS (SELECT sku_brand, order_date AS date_id, sales FROM paid JOIN stored_skus USING (sku_id)),
grid AS (
    SELECT sku_brand, date_id, {_GROSS_SALES_AGG}
    FROM (SELECT DISTINCT sku_brand, date_id FROM stored_skus, stored_dates WHERE sku_brand IS NOT NULL)
    LEFT JOIN sold USING (sku_brand, date_id) GROUP BY ALL)
SELECT g.sku_brand, g.date_id, g.gross_sales,
       (sum(e.gross_sales) FILTER (e.date_id > g.date_id - 7))::BIGINT AS sales_7d,
       (sum(e.gross_sales) FILTER (year(e.date_id) = year(g.date_id)))::BIGINT AS sales_ytd,
       max(e.gross_sales) FILTER (e.date_id = g.date_id - 7) AS sales_week_ago
FROM grid g JOIN grid e ON g.sku_brand = e.sku_brand AND e.date_id <= g.date_id GROUP BY ALL
"""

WEEKDAY_SALES_PROFILE = f"""
WITH {PAID_LINES_CTE}
SELECT *, orders / days AS orders_per_day, gross_sales / days AS sales_per_day FROM (
    SELECT date_year, date_dayname, count(DISTINCT date_id) AS days,
           count(DISTINCT (order_id, order_date)) FILTER (order_id IS NOT NULL) AS orders, {_GROSS_SALES_AGG}
    FROM stored_dates LEFT JOIN paid ON order_date = date_id GROUP BY ALL)
"""

MONTHLY_ORDER_KPIS = f"""
WITH orders AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(round({mean("total")}), 0) AS value, coalesce(round({mean("shipping_fee")}), 0) AS fee
    FROM order_lines WHERE {FULL_ORDER_KEY} GROUP BY order_id, customer_id, order_date),
firsts AS (SELECT customer_id, min(order_month) AS first_month FROM orders WHERE value > 0 GROUP BY ALL)
SELECT order_month, count(*) FILTER (value > 0) AS paid_orders, count(*) FILTER (value <= 0) AS unpaid_orders,
       sum(if(value > 0, value, 0))::BIGINT AS revenue, sum(if(value > 0, fee, 0))::BIGINT AS shipping,
       count(DISTINCT customer_id) FILTER (value > 0) AS customers,
       count(DISTINCT customer_id) FILTER (first_month = order_month) AS new_customers,
       avg(value) FILTER (value > 0) AS mean_order_value
FROM orders LEFT JOIN firsts USING (customer_id) GROUP BY order_month
"""

BRAND_GROWTH = f"""
WITH {PAID_LINES_CTE},
months AS (
    SELECT sku_brand, order_month, {_GROSS_SALES_AGG} FROM paid LEFT JOIN stored_skus USING (sku_id)
    WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.gross_sales / nullif(sum(m.gross_sales) OVER (PARTITION BY m.order_month), 0) AS share,
       m.gross_sales / nullif(p.gross_sales, 0) AS month_ratio, m.gross_sales / nullif(y.gross_sales, 0) AS year_ratio,
       (rank() OVER (PARTITION BY m.order_month ORDER BY m.gross_sales DESC))::INT AS sales_rank
FROM months m
LEFT JOIN months p ON m.sku_brand IS NOT DISTINCT FROM p.sku_brand AND m.order_month = p.order_month + INTERVAL 1 MONTH
LEFT JOIN months y ON m.sku_brand IS NOT DISTINCT FROM y.sku_brand AND m.order_month = y.order_month + INTERVAL 1 YEAR
"""

SALES_BY_BRAND_AS_LISTED = f"""
WITH {PAID_LINES_CTE},
listings AS (
    SELECT sku_id, uploaded_at::DATE AS day, brand FROM product_sheet WHERE NOT {missing("sku_id", "brand")}
    QUALIFY row_number() OVER (PARTITION BY sku_id, uploaded_at::DATE ORDER BY uploaded_at DESC, row_id DESC) = 1)
SELECT order_month, brand AS listed_brand, count(*) AS lines, {_GROSS_SALES_AGG}, {_UNITS_AGG}
FROM paid ASOF LEFT JOIN listings ON paid.sku_id = listings.sku_id AND order_date >= day
WHERE order_date IS NOT NULL GROUP BY ALL
"""

PROMOTION_DEPTH = f"""
WITH orders AS (
    SELECT order_date, {PROMOTION} AS implied, {mean("total")} AS mean_total, sum(sales) AS sales,
           sum(quantity) AS quantity, sum(return_q) AS return_q
    FROM order_lines WHERE {FULL_ORDER_KEY} GROUP BY order_id, customer_id, order_date)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE WHEN implied < 0 THEN 'surcharge' WHEN implied = 0 THEN 'none' WHEN implied / sales < 0.05 THEN 'light'
            WHEN implied / sales < 0.15 THEN 'medium' ELSE 'deep' END AS band,
       count(*) AS orders, sum(implied)::BIGINT AS promotion, {_GROSS_SALES_AGG}, {_UNITS_AGG},
       coalesce(sum(return_q), 0)::BIGINT AS returned_units
FROM orders WHERE implied IS NOT NULL AND sales > 0 AND mean_total > 0 GROUP BY ALL
"""

TOP_SKUS_PER_BRAND = f"""
WITH {PAID_LINES_CTE},
years AS (
    SELECT year(order_date)::INT AS order_year, sku_brand, sku_id, sku_name, {_GROSS_SALES_AGG}, {_UNITS_AGG}
    FROM paid JOIN stored_skus USING (sku_id) WHERE order_date IS NOT NULL AND sku_brand IS NOT NULL GROUP BY ALL)
SELECT order_year, sku_brand,
       (row_number() OVER (PARTITION BY order_year, sku_brand ORDER BY gross_sales DESC, sku_id))::INT AS position,
       sku_id, sku_name, gross_sales, units
FROM years QUALIFY position <= 10
"""

SKU_ABC_CLASSES = f"""
WITH {PAID_LINES_CTE},
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(gross_sales) OVER best AS reached,
           sum(gross_sales) OVER () AS whole
    FROM (SELECT sku_id, {_GROSS_SALES_AGG} FROM paid WHERE sku_id IS NOT NULL GROUP BY ALL) WHERE gross_sales > 0
    WINDOW best AS (ORDER BY gross_sales DESC, sku_id))
SELECT sku_id, gross_sales, position, reached / whole AS cumulative_share,
       CASE WHEN (reached - gross_sales) / whole < 0.8 THEN 'A' WHEN (reached - gross_sales) / whole < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

ITEM_RETURN_RATES = f"""
WITH {PAID_LINES_CTE},
listings AS (
    SELECT sku_brand, item_id, {_UNITS_AGG}, coalesce(sum(return_q), 0)::BIGINT AS returned_units,
           coalesce(sum(sales::BIGINT * return_q / quantity), 0) AS returned_value
    FROM paid JOIN stored_skus USING (sku_id) WHERE quantity > 0 GROUP BY ALL)
SELECT sku_brand, item_id, units, returned_units, returned_units / units AS return_rate,
       sum(returned_units) OVER brand / sum(units) OVER brand AS brand_return_rate, returned_value
FROM listings WINDOW brand AS (PARTITION BY sku_brand)
"""

SALES_SPIKE_DAYS = f"""
WITH {PAID_LINES_CTE},
days AS (
    SELECT sku_id, order_date, {_UNITS_AGG} FROM paid WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT *, order_date - range::INT AS earlier FROM days, range(1, 29) WHERE units >= 10)
SELECT s.sku_id, s.order_date, s.units, median(coalesce(d.units, 0))::DOUBLE AS usual_units
FROM spans s LEFT JOIN days d ON s.sku_id = d.sku_id AND earlier = d.order_date
GROUP BY s.sku_id, s.order_date, s.units HAVING s.units > 3 * usual_units
"""

SKU_SALES_GAPS = f"""
WITH {PAID_LINES_CTE},
days AS (SELECT DISTINCT sku_id, order_date FROM paid WHERE sku_id IS NOT NULL AND order_date <= '2024-12-31'),
gaps AS (
    SELECT sku_id, order_date + 1 AS gap_start,
           lead(order_date, 1, DATE '2025-01-01') OVER (PARTITION BY sku_id ORDER BY order_date) - 1 AS gap_end
    FROM days)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days, gap_end = '2024-12-31' AS still_open
FROM gaps WHERE gap_days >= 28
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE placed AS (SELECT DISTINCT sku_id, item_id FROM product_sheet WHERE NOT {missing("sku_id", "item_id")}),
reach(sku_id, item_id) AS (
    FROM placed UNION
    SELECT reach.sku_id, onward.item_id
    FROM reach JOIN placed beside USING (item_id) JOIN placed onward ON beside.sku_id = onward.sku_id)
SELECT reach.sku_id, min(placed.sku_id) AS family_id, count(DISTINCT placed.sku_id) AS family_skus,
       count(DISTINCT item_id) AS family_items
FROM reach JOIN placed USING (item_id) GROUP BY ALL
"""

CUSTOMER_RFM = f"""
WITH {PAID_LINES_CTE},
customers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days, count(DISTINCT order_id) AS orders,
           {_GROSS_SALES_AGG}
    FROM paid WHERE customer_id IS NOT NULL AND order_date < '2025-01-01' GROUP BY ALL)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY gross_sales) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
"""

COHORT_RETENTION = f"""
WITH {PAID_LINES_CTE},
cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM paid WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention, {_GROSS_SALES_AGG}
FROM paid JOIN cohorts USING (customer_id) WHERE order_date IS NOT NULL GROUP BY cohort_month, months_since, cohort_size
"""

BASKET_PAIRS = f"""
WITH {_BASKETS_CTE}, held AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS support FROM members)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets, count(*) / a.support AS confidence_a,
       count(*) / b.support AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.support * b.support) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.support, b.support HAVING baskets >= 3
"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE {_BASKETS_CTE},
held(order_id, skus) AS (
    SELECT order_id, [sku_id] FROM members UNION ALL
    SELECT order_id, skus || [sku_id] AS grown FROM held JOIN members USING (order_id)
    WHERE sku_id > skus[-1] AND len(skus) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, 0.0005 * count(DISTINCT order_id)) FROM members))
SELECT skus[1] AS sku_1, skus[2] AS sku_2, skus[3] AS sku_3, skus[4] AS sku_4, len(skus)::INT AS set_size,
       count(*) AS baskets
FROM held WHERE len(skus) > 1 GROUP BY ALL
"""
