-- Units and lines over every grouping of category and size.
WITH t AS (SELECT Category, Size, Quantity FROM current_lines WHERE Quantity > 0)
SELECT Category, Size, true AS by_category, true AS by_size, CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS lines FROM t GROUP BY Category, Size
UNION ALL SELECT Category, NULL, true, false, CAST(SUM(Quantity) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM t GROUP BY Category
UNION ALL SELECT NULL, Size, false, true, CAST(SUM(Quantity) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM t GROUP BY Size
UNION ALL SELECT NULL, NULL, false, false, CAST(SUM(Quantity) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM t
