-- Daily revenue over every calendar day, cumulative total and trailing seven-day average.
WITH d AS (SELECT Order_Date AS day, SUM(CAST(Amount AS DECIMAL(18,2))) AS revenue
           FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
r AS (SELECT s.day, CAST(COALESCE(d.revenue, 0) AS DECIMAL(18,2)) AS revenue FROM s LEFT JOIN d USING (day))
SELECT day, revenue,
       CAST(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue,
       CAST(ROUND(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7, 2) AS DECIMAL(18,2)) AS avg_7d
FROM r
