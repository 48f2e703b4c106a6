-- Both directions of every frequent SKU pair with confidence and lift, by brute force over all pairs.
WITH b AS (SELECT DISTINCT Order_ID, SKU FROM current_lines WHERE Quantity > 0),
t AS (SELECT COUNT(DISTINCT Order_ID) AS n FROM b),
i AS (SELECT SKU, COUNT(*) AS c FROM b GROUP BY SKU),
p AS (SELECT x.SKU AS a, y.SKU AS c2, COUNT(*) AS orders FROM b x JOIN b y ON x.Order_ID = y.Order_ID AND x.SKU <> y.SKU
      GROUP BY 1, 2)
SELECT p.a AS antecedent, p.c2 AS consequent, CAST(p.orders AS BIGINT) AS orders, p.orders / ia.c AS confidence,
       (p.orders / ia.c) / (ic.c / t.n) AS lift
FROM p JOIN i ia ON ia.SKU = p.a JOIN i ic ON ic.SKU = p.c2, t
WHERE p.orders >= greatest(2, ceil(0.0005 * t.n))
