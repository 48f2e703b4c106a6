-- Recent weeks' revenue, grown as earlier weeks grew from the same age on.
WITH w AS (SELECT CAST(unnest(generate_series(
               least((SELECT date_trunc('week', min(Order_Date)) FROM silver_all), TIMESTAMP '2023-05-08'), TIMESTAMP '2023-06-26', INTERVAL 7 DAY)) AS DATE) AS week),
t AS (SELECT week, a, CAST(week + to_days(CAST(7 * (a + 1) AS INTEGER)) AS TIMESTAMPTZ) AS until FROM w, range(9) r(a)
      UNION ALL SELECT week, 99, TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM w),
moments AS (SELECT DISTINCT until FROM t),
v AS (SELECT until, Order_Date, Quantity, CAST(Amount AS DECIMAL(18,2)) AS amount,
             row_number() OVER (PARTITION BY until, id ORDER BY landed_at DESC, source_file DESC) AS n
      FROM moments JOIN silver_all ON landed_at < until),
s AS (SELECT until, CAST(date_trunc('week', Order_Date) AS DATE) AS week, sum(amount) AS r FROM v WHERE n = 1 AND Quantity > 0 GROUP BY ALL),
k AS (SELECT t.week, t.a, coalesce(s.r, 0) AS r FROM t LEFT JOIN s USING (week, until)),
g AS (SELECT x.a, CASE WHEN sum(x.r) = 0 THEN 1 ELSE CAST(sum(y.r) AS DOUBLE) / CAST(sum(x.r) AS DOUBLE) END AS growth
      FROM k x JOIN k y ON x.week = y.week AND y.a = x.a + 1
      WHERE x.week + to_days(CAST(7 * (x.a + 2) AS INTEGER)) <= DATE '2023-07-03' GROUP BY x.a),
every_age AS (SELECT r.a, coalesce(g.growth, 1) AS growth FROM range(8) r(a) LEFT JOIN g USING (a))
SELECT k.week, CAST(k.a AS INTEGER) AS age, CAST(k.r AS DECIMAL(18,2)) AS revenue_known,
       CAST(k.r AS DOUBLE) * (SELECT product(growth) FROM every_age e WHERE e.a >= k.a) AS revenue_expected,
       CAST(n.r AS DECIMAL(18,2)) AS revenue_now
FROM k JOIN k n ON n.week = k.week AND n.a = 99
WHERE k.week = DATE '2023-07-03' - to_days(CAST(7 * (k.a + 1) AS INTEGER)) AND k.a < 8
