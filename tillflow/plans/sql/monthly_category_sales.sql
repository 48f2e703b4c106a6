-- Sold lines, units and revenue per order month and category from current lines.
SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month, Category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL GROUP BY 1, 2
