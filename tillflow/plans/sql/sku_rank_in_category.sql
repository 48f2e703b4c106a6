-- Revenue rank and share of every sold SKU within its category.
WITH g AS (SELECT Category, SKU, CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
           FROM current_lines WHERE Quantity > 0 GROUP BY Category, SKU)
SELECT Category, SKU, revenue, CAST(rank() OVER (PARTITION BY Category ORDER BY revenue DESC) AS INTEGER) AS rank,
       CASE WHEN SUM(revenue) OVER (PARTITION BY Category) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY Category) AS DOUBLE) END AS share
FROM g
