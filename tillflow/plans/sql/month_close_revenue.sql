-- Revenue per order month from the versions known at month end, 30 days later and now.
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', Order_Date) AS DATE) AS month FROM silver_all WHERE Order_Date IS NOT NULL),
t AS (SELECT month, 'close' AS view, CAST(month + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS until FROM m
      UNION ALL SELECT month, 'later', CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMPTZ) FROM m
      UNION ALL SELECT month, 'now', TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM m),
k AS (SELECT month, view, Order_Date, Quantity, CAST(Amount AS DECIMAL(18,2)) AS a,
             row_number() OVER (PARTITION BY month, view, id ORDER BY landed_at DESC, source_file DESC) AS n
      FROM t JOIN silver_all ON landed_at < until),
r AS (SELECT month, COALESCE(SUM(a) FILTER (WHERE view = 'close'), 0) AS c, COALESCE(SUM(a) FILTER (WHERE view = 'later'), 0) AS l,
             COALESCE(SUM(a) FILTER (WHERE view = 'now'), 0) AS w
      FROM k WHERE n = 1 AND Quantity > 0 AND date_trunc('month', Order_Date) = month GROUP BY month)
SELECT month, CAST(c AS DECIMAL(18,2)) AS revenue_at_close, CAST(l AS DECIMAL(18,2)) AS revenue_after_30_days,
       CAST(w AS DECIMAL(18,2)) AS revenue_now, CASE WHEN c <> 0 THEN CAST(w - c AS DOUBLE) / CAST(c AS DOUBLE) * 100 END AS change_pct
FROM r
