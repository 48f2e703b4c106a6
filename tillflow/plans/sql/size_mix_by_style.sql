-- Units per style and size with the size's share of the style.
WITH g AS (SELECT Style, Size, SUM(Quantity) AS units FROM current_lines WHERE Quantity > 0 GROUP BY Style, Size)
SELECT Style, Size, CAST(units AS BIGINT) AS units,
       CAST(units AS DOUBLE) / SUM(units) OVER (PARTITION BY Style) AS share
FROM g
