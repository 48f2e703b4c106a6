-- Spread of realised unit prices per SKU.
SELECT SKU, CAST(COUNT(*) AS BIGINT) AS lines, MIN(Price) AS min_price, MAX(Price) AS max_price, AVG(Price) AS avg_price,
       stddev_samp(Price) AS stddev_price, (MAX(Price) - MIN(Price)) / MAX(Price) * 100 AS spread_pct
FROM current_lines WHERE Quantity > 0 AND Amount > 0 GROUP BY SKU
