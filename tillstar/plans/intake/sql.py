"""DuckDB reference queries for the expected results of cell validation."""


def missing(*cells: str) -> str:
    """Build a SQL predicate that is true if any cell is null, empty or a missing-value marker."""
    conditions = [
        f"coalesce({cell}, '') IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'nan')"
        for cell in cells
    ]
    return f"({' OR '.join(conditions)})"


_CELLS_CTE = rf"""
cells AS (
    SELECT row_id, column_name, cell_text, {missing("cell_text")} AS absent,
           regexp_full_match(cell_text, ' *-?[0-9]+(\.[0-9]+)? *') AS numeric,
           (try_cast(regexp_extract(cell_text, '[0-9]+') AS HUGEINT) + regexp_matches(cell_text, '\.[5-9]')::INT)
               * if(contains(cell_text, '-'), -1, 1) AS number,
           if(regexp_full_match(cell_text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND cell_text NOT LIKE '0000%', try_cast(left(cell_text, 10) AS DATE), NULL) AS day
    FROM transaction_sheet UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (
        order_id, customer, order_date, sku_id, sales, quantity, returned_quantity, net_sales, shipping_fee, total))),
judged AS (
    SELECT *, CASE
        WHEN column_name IN ('order_id', 'sku_id') THEN if(length(cell_text) > 20, 'too_long', NULL)
        WHEN column_name = 'customer' THEN if(length(cell_text) > 255, 'too_long', NULL)
        WHEN absent THEN 'missing'
        WHEN column_name = 'order_date' THEN if(day IS NULL, 'not_a_date', NULL)
        WHEN NOT numeric THEN 'not_a_number'
        WHEN try_cast(number AS INT) IS NULL THEN 'out_of_range'
        WHEN column_name LIKE '%quantity' AND try_cast(number AS SMALLINT) IS NULL THEN 'out_of_range'
    END AS reason FROM cells)"""

TRANSACTION_CELL_ERRORS = f"""
WITH {_CELLS_CTE}
SELECT row_id, column_name, reason, cell_text FROM judged WHERE reason IS NOT NULL
"""

CONFORM_TRANSACTIONS = f"""
WITH {_CELLS_CTE}
SELECT row_id,
       max(cell_text) FILTER (column_name = 'order_id' AND NOT absent) AS order_id,
       max(cell_text) FILTER (column_name = 'customer' AND NOT absent) AS customer_id,
       max(day) FILTER (column_name = 'order_date') AS order_date,
       max(cell_text) FILTER (column_name = 'sku_id' AND NOT absent) AS sku_id,
       (max(number) FILTER (column_name = 'sales'))::INT AS sales,
       (max(number) FILTER (column_name = 'quantity'))::SMALLINT AS quantity,
       (max(number) FILTER (column_name = 'returned_quantity'))::SMALLINT AS return_q,
       (max(number) FILTER (column_name = 'net_sales'))::INT AS net_sales,
       (max(number) FILTER (column_name = 'shipping_fee'))::INT AS shipping_fee,
       (max(number) FILTER (column_name = 'total'))::INT AS total
FROM judged GROUP BY row_id HAVING count(reason) = 0
"""
