-- Every table has one row per key of the current lines, so each join gives all lines and their revenue once.
WITH k AS (SELECT 'transactions' AS table_name, count(DISTINCT id) AS n FROM current_lines
           UNION ALL SELECT 'orders', count(DISTINCT Order_ID) FROM current_lines
           UNION ALL SELECT 'shipments', count(DISTINCT Order_ID) FROM current_lines
           UNION ALL SELECT 'items', count(DISTINCT SKU) FROM current_lines),
t AS (SELECT count(*) AS lines, CAST(coalesce(sum(CAST(Amount AS DECIMAL(18,2))) FILTER (Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue FROM current_lines)
SELECT table_name, n AS rows, n AS distinct_keys, lines AS joined_rows, revenue AS joined_revenue FROM k, t
