-- Uninflated orders and revenue per business or consumer segment from current lines.
SELECT CASE WHEN B2B = 'False' THEN 'B2C' ELSE 'B2B' END AS segment,
       CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) / 83.9713, 2) AS DOUBLE) AS revenue_usd
FROM current_lines WHERE Quantity > 0 GROUP BY 1
