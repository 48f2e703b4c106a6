-- Week-over-week revenue growth per category, a missing previous week counting as 0.00.
WITH w AS (SELECT CAST(date_trunc('week', Order_Date) AS DATE) AS week, Category,
                  CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
           FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL GROUP BY 1, 2)
SELECT a.week, a.Category, a.revenue, CAST(COALESCE(b.revenue, 0) AS DECIMAL(18,2)) AS prev_revenue,
       CASE WHEN COALESCE(b.revenue, 0) <> 0
            THEN CAST(ROUND((a.revenue - b.revenue) / b.revenue * 100, 2) AS DOUBLE) END AS growth_pct
FROM w a LEFT JOIN w b ON b.week = a.week - INTERVAL 7 DAY AND b.Category IS NOT DISTINCT FROM a.Category
