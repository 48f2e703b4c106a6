-- Distinct orders and revenue per raw B2B flag through the row-level fact-to-orders join.
WITH g AS (SELECT o.B2B, COUNT(DISTINCT f.Order_ID) AS n, ROUND(SUM(CAST(f.Amount AS DECIMAL(18,2))), 2) AS r
           FROM silver_all f JOIN silver_all o ON f.Order_ID = o.Order_ID
           WHERE f.Quantity > 0 GROUP BY o.B2B)
SELECT CASE WHEN B2B = 'False' THEN 'B2C' ELSE 'B2B' END AS B2B_BC2, CAST(n AS BIGINT) AS Total_Orders,
       CAST(r AS DOUBLE) AS Total_Revenue, CAST(ROUND(r / 83.9713, 2) AS DOUBLE) AS Total_Revenue_Dolar
FROM g
