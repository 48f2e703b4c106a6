-- Units and revenue per SKU, style and category through the row-level fact-to-items join.
WITH fact AS (SELECT SKU, Quantity, Amount FROM silver_all WHERE Quantity > 0),
items AS (SELECT SKU, Style, Category FROM silver_all),
j AS (SELECT i.SKU, i.Style, i.Category, f.Quantity, CAST(f.Amount AS DECIMAL(18,2)) AS a
      FROM fact f JOIN items i ON f.SKU = i.SKU)
SELECT SKU, Style, Category, CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity_Sold,
       CAST(ROUND(SUM(a), 2) AS DECIMAL(19,2)) AS Total_Revenue,
       CAST(ROUND(SUM(a) / 83.9713, 2) AS DOUBLE) AS Total_Revenue_Dolar
FROM j GROUP BY SKU, Style, Category
