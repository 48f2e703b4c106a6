-- Month-over-month revenue change per category and its volume, price and mix effects.
WITH s AS (SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month, Category, SKU, SUM(Quantity) AS q,
                  COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS r
           FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL GROUP BY ALL),
c AS (SELECT month, Category, SUM(q) AS q, SUM(r) AS r FROM s GROUP BY ALL),
p AS (SELECT s.month, s.Category, SUM(CAST(s.r AS DOUBLE) - s.q * CAST(o.r AS DOUBLE) / o.q) AS price
      FROM s JOIN s o ON o.month = s.month - INTERVAL 1 MONTH AND o.Category IS NOT DISTINCT FROM s.Category AND o.SKU = s.SKU GROUP BY ALL),
e AS (SELECT c.month, c.Category, c.r - o.r AS change,
             CAST(round(CAST((c.q - o.q) * CAST(o.r AS DOUBLE) / o.q AS DECIMAL(30,8)), 2) AS DECIMAL(18,2)) AS volume,
             CAST(round(CAST(COALESCE(price, 0) AS DECIMAL(30,8)), 2) AS DECIMAL(18,2)) AS price
      FROM c JOIN c o ON o.month = c.month - INTERVAL 1 MONTH AND o.Category IS NOT DISTINCT FROM c.Category
      LEFT JOIN p ON p.month = c.month AND p.Category IS NOT DISTINCT FROM c.Category)
SELECT month, Category, CAST(change AS DECIMAL(18,2)) AS revenue_change, volume AS volume_effect, price AS price_effect,
       CAST(change - volume - price AS DECIMAL(18,2)) AS mix_effect
FROM e
