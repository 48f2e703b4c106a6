-- Orders, lines, units and revenue per fulfilment method, channel and service level.
SELECT Fulfilment, Sales_Channel, Ship_Status, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM current_lines WHERE Quantity > 0 GROUP BY 1, 2, 3
