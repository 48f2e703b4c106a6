-- Units and revenue per category through the row-level fact-to-items join.
WITH fact AS (SELECT SKU, Quantity, Amount FROM silver_all WHERE Quantity > 0),
items AS (SELECT SKU, Category FROM silver_all),
g AS (SELECT i.Category, SUM(f.Quantity) AS q, ROUND(SUM(CAST(f.Amount AS DECIMAL(18,2))), 2) AS r
      FROM fact f JOIN items i ON f.SKU = i.SKU GROUP BY i.Category)
SELECT Category, CAST(q AS BIGINT) AS Total_Quantity_Sold, CAST(r AS DOUBLE) AS Total_Revenue,
       CAST(ROUND(r / 83.9713, 2) AS DOUBLE) AS Total_Revenue_Dolar
FROM g
