-- Totals per state recounted after every batch, and how they differ from those before it.
WITH n AS (SELECT *, row_number() OVER (ORDER BY landed_at, source_file) AS k
           FROM (SELECT DISTINCT landed_at, source_file FROM order_lines_raw)),
lines AS (SELECT DISTINCT s.id, s.Order_ID, s.Ship_State, s.Quantity, CAST(s.Amount AS DECIMAL(18,2)) AS a, n.k
          FROM silver_all s JOIN n USING (landed_at, source_file)),
known AS (SELECT n.k AS b, l.* FROM n JOIN lines l ON l.k <= n.k
          QUALIFY row_number() OVER (PARTITION BY n.k, l.id ORDER BY l.k DESC) = 1),
t AS (SELECT b, Ship_State, count(DISTINCT Order_ID) AS orders, count(*) AS lines, sum(Quantity) AS units, coalesce(sum(a), 0) AS revenue
      FROM known WHERE Quantity > 0 GROUP BY b, Ship_State),
d AS (SELECT coalesce(x.b, y.b + 1) AS b, coalesce(x.Ship_State, y.Ship_State) AS Ship_State,
             coalesce(x.orders, 0) - coalesce(y.orders, 0) AS orders, coalesce(x.lines, 0) - coalesce(y.lines, 0) AS lines,
             coalesce(x.units, 0) - coalesce(y.units, 0) AS units, coalesce(x.revenue, 0) - coalesce(y.revenue, 0) AS revenue
      FROM t x FULL JOIN t y ON x.b = y.b + 1 AND x.Ship_State = y.Ship_State)
SELECT n.source_file, n.landed_at, d.Ship_State, CAST(d.orders AS BIGINT) AS orders, CAST(d.lines AS BIGINT) AS lines,
       CAST(d.units AS BIGINT) AS units, CAST(d.revenue AS DECIMAL(18,2)) AS revenue
FROM d JOIN n ON d.b = n.k WHERE d.orders <> 0 OR d.lines <> 0 OR d.units <> 0 OR d.revenue <> 0
