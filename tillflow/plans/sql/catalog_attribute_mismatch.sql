-- SKUs whose category or size on current lines disagrees with the stock sheet.
WITH s AS (SELECT * FROM (SELECT regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') AS sku, upper(Category) AS category,
                                 Size AS size,
                                 row_number() OVER (PARTITION BY regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g')
                                                    ORDER BY CAST("index" AS BIGINT) DESC) AS k
                          FROM stock_report_raw) WHERE k = 1 AND sku <> ''),
t AS (SELECT SKU, Category, Size, COUNT(*) AS lines FROM current_lines GROUP BY SKU, Category, Size)
SELECT t.SKU, t.Category AS feed_category, s.category AS sheet_category, t.Size AS feed_size, s.size AS sheet_size,
       CAST(t.lines AS BIGINT) AS lines
FROM t JOIN s ON t.SKU = s.sku
WHERE t.Category IS DISTINCT FROM s.category OR t.Size IS DISTINCT FROM s.size
