-- Business-customer share of revenue and orders per destination state.
WITH t AS (SELECT *, CASE WHEN B2B = 'False' THEN 'B2C' ELSE 'B2B' END AS seg, CAST(Amount AS DECIMAL(18,2)) AS a
           FROM current_lines WHERE Quantity > 0),
g AS (SELECT Ship_State, CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(COALESCE(SUM(a) FILTER (WHERE seg = 'B2B'), 0) AS DECIMAL(18,2)) AS b2b_revenue,
             CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
             CAST(COUNT(DISTINCT Order_ID) FILTER (WHERE seg = 'B2B') AS BIGINT) AS b2b_orders
      FROM t GROUP BY Ship_State)
SELECT Ship_State, revenue, b2b_revenue,
       CASE WHEN revenue <> 0 THEN CAST(b2b_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS b2b_share,
       orders, b2b_orders
FROM g
