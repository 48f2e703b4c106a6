-- One row per SKU: attributes of its newest current line, line count and last sold unit price.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY SKU ORDER BY landed_at DESC, CAST(id AS HUGEINT) DESC) AS k,
                  row_number() OVER (PARTITION BY SKU, (Quantity > 0 AND Amount > 0) IS TRUE
                                     ORDER BY landed_at DESC, CAST(id AS HUGEINT) DESC) AS kp
           FROM current_lines)
SELECT SKU, MAX(Style) FILTER (WHERE k = 1) AS Style, MAX(Category) FILTER (WHERE k = 1) AS Category,
       MAX(Size) FILTER (WHERE k = 1) AS Size, MAX(ASIN) FILTER (WHERE k = 1) AS ASIN, CAST(COUNT(*) AS BIGINT) AS lines,
       MAX(Price) FILTER (WHERE kp = 1 AND Quantity > 0 AND Amount > 0) AS last_price
FROM r GROUP BY SKU
