-- Lines, orders, units and revenue per promotion id.
WITH e AS (SELECT DISTINCT id, source_file, Order_ID, Quantity, Amount, trim(u.p) AS promotion_id
           FROM current_lines, unnest(string_split(promotion_ids, ',')) AS u(p)
           WHERE promotion_ids IS NOT NULL)
SELECT promotion_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM e WHERE promotion_id <> '' GROUP BY promotion_id
