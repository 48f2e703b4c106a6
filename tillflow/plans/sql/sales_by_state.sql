-- Joined row count and revenue per destination state through the row-level fact-to-shipments join.
SELECT s.Ship_State, CAST(COUNT(*) AS BIGINT) AS Total_Orders,
       CAST(ROUND(SUM(CAST(f.Amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS Total_Revenue
FROM silver_all f JOIN silver_all s ON f.Order_ID = s.Order_ID
WHERE f.Quantity > 0
GROUP BY s.Ship_State
