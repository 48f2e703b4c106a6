-- SKU pairs in at least max(2, ceil(0.0005 * baskets)) baskets, by brute force over all pairs.
WITH b AS (SELECT DISTINCT Order_ID, SKU FROM current_lines WHERE Quantity > 0),
t AS (SELECT COUNT(DISTINCT Order_ID) AS n FROM b),
p AS (SELECT x.SKU AS sku_a, y.SKU AS sku_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.Order_ID = y.Order_ID AND x.SKU < y.SKU GROUP BY 1, 2)
SELECT sku_a, sku_b, CAST(orders AS BIGINT) AS orders, orders / t.n AS support
FROM p, t WHERE orders >= greatest(2, ceil(0.0005 * t.n))
