-- Uninflated lines, orders, units and revenue per category from current lines.
SELECT Category, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) / 83.9713, 2) AS DOUBLE) AS revenue_usd
FROM current_lines WHERE Quantity > 0 GROUP BY Category
