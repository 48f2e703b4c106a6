-- Runs of consecutive sales days with the same lowest daily unit price, per SKU.
WITH d AS (SELECT SKU, Order_Date, MIN(CAST(CAST((2 * CAST(CAST(Amount AS DECIMAL(18,2)) * 100 AS HUGEINT) + Quantity) // (2 * Quantity) AS DECIMAL(14,0)) * 0.01 AS DECIMAL(12,2))) AS p
           FROM current_lines WHERE Quantity > 0 AND Amount > 0 AND Order_Date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN lag(p) OVER (PARTITION BY SKU ORDER BY Order_Date) = p THEN 0 ELSE 1 END AS s FROM d),
g AS (SELECT *, SUM(s) OVER (PARTITION BY SKU ORDER BY Order_Date ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT SKU, MIN(Order_Date) AS valid_from, MAX(Order_Date) AS valid_to, MIN(p) AS unit_price,
       CAST(COUNT(*) AS INTEGER) AS days
FROM g GROUP BY SKU, run
