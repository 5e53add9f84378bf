"""DuckDB reference query for price elasticity, the only model with an exact expected result."""

PRICE_ELASTICITY = """
WITH fits AS (
    SELECT sku_id, count(*) AS lines, regr_slope(ln(quantity), ln(sales / quantity)) AS slope,
           regr_intercept(ln(quantity), ln(sales / quantity)) AS level
    FROM order_lines WHERE sku_id IS NOT NULL AND total > 0 AND sales > 0 AND quantity > 0
    GROUP BY sku_id HAVING lines >= 30 AND count(DISTINCT sales / quantity) > 1)
SELECT sku_id, lines, if(abs(slope) <= 1e-9, 0, slope) AS elasticity, if(abs(level) <= 1e-9, 0, level) AS intercept
FROM fits
"""
