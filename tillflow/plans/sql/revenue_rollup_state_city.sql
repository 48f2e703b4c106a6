-- Revenue and orders per state and city, state subtotals and a grand total.
WITH t AS (SELECT Ship_State, Ship_City, Order_ID, CAST(Amount AS DECIMAL(18,2)) AS a FROM current_lines WHERE Quantity > 0)
SELECT 'city' AS level, Ship_State, Ship_City, CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders FROM t GROUP BY Ship_State, Ship_City
UNION ALL
SELECT 'state', Ship_State, NULL, CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)), CAST(COUNT(DISTINCT Order_ID) AS BIGINT)
FROM t GROUP BY Ship_State
UNION ALL
SELECT 'total', NULL, NULL, CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)), CAST(COUNT(DISTINCT Order_ID) AS BIGINT) FROM t
