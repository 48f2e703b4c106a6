-- Days whose revenue is more than three population SDs from the previous 28 days of the day series.
WITH d AS (SELECT Order_Date AS day, SUM(CAST(Amount AS DECIMAL(18,2))) AS revenue
           FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
r AS (SELECT s.day, CAST(COALESCE(d.revenue, 0) AS DECIMAL(18,2)) AS revenue FROM s LEFT JOIN d USING (day)),
w AS (SELECT day, revenue, row_number() OVER (ORDER BY day) AS k,
             AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28d,
             stddev_pop(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd_28d
      FROM r)
SELECT day, revenue, mean_28d, sd_28d, (CAST(revenue AS DOUBLE) - mean_28d) / sd_28d AS z
FROM w WHERE k > 28 AND sd_28d > 0 AND abs((CAST(revenue AS DOUBLE) - mean_28d) / sd_28d) > 3
