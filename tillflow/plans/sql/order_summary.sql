-- One row per order with true totals from current lines; attributes from the newest line.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY Order_ID ORDER BY landed_at DESC, CAST(id AS HUGEINT) DESC) AS k
           FROM current_lines)
SELECT Order_ID, MAX(Order_Date) FILTER (WHERE k = 1) AS order_date, MAX(Order_Status) FILTER (WHERE k = 1) AS status,
       MAX(Ship_State) FILTER (WHERE k = 1) AS ship_state, MAX(B2B) FILTER (WHERE k = 1) AS b2b,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM r GROUP BY Order_ID
