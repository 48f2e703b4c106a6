-- Daily orders, sold lines, units, revenue and cancelled orders from current lines.
SELECT Order_Date, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE Quantity > 0) AS BIGINT) AS sold_lines,
       CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT Order_ID) FILTER (WHERE Order_Status = 'Cancelled') AS BIGINT) AS cancelled_orders
FROM current_lines WHERE Order_Date IS NOT NULL GROUP BY Order_Date
