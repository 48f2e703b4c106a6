-- Lines, orders, units and revenue per order status over all current lines.
SELECT Order_Status, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM current_lines GROUP BY Order_Status
