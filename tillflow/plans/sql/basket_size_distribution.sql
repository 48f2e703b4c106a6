-- Orders by number of distinct current lines.
WITH o AS (SELECT Order_ID, COUNT(DISTINCT id) AS basket_lines FROM current_lines GROUP BY Order_ID)
SELECT CAST(basket_lines AS INTEGER) AS basket_lines, CAST(COUNT(*) AS BIGINT) AS orders,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM o GROUP BY basket_lines
