-- The three highest-revenue cities of each state.
WITH g AS (SELECT Ship_State, Ship_City, CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
                  CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders
           FROM current_lines WHERE Quantity > 0 GROUP BY Ship_State, Ship_City),
r AS (SELECT *, row_number() OVER (PARTITION BY Ship_State ORDER BY revenue DESC, Ship_City ASC NULLS FIRST) AS rk FROM g)
SELECT Ship_State, CAST(rk AS INTEGER) AS rank, Ship_City, revenue, orders FROM r WHERE rk <= 3
