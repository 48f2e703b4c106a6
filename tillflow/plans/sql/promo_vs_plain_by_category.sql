-- Sold lines with and without a promotion per category.
WITH t AS (SELECT Category, Quantity, CAST(Amount AS DECIMAL(18,2)) AS a,
                  COALESCE(len(list_filter(list_transform(string_split(promotion_ids, ','), lambda x: trim(x)), lambda x: x <> '')) > 0,
                           false) AS has_promotion
           FROM current_lines WHERE Quantity > 0)
SELECT Category, has_promotion, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(a), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(COALESCE(SUM(a), 0) / COUNT(*), 2) AS DECIMAL(18,2)) AS avg_line_revenue
FROM t GROUP BY 1, 2
