-- The typed stock sheet, one row per trimmed SKU, the later sheet line winning.
WITH t AS (SELECT regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') AS sku, Design_No AS design_no,
                  upper(Category) AS category, Size AS size, Color AS color,
                  CASE WHEN regexp_full_match(trim(Stock), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trunc(CAST(trim(Stock) AS DECIMAL(38,6))) AS BIGINT) END AS stock_units,
                  row_number() OVER (PARTITION BY regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g')
                                     ORDER BY CAST("index" AS BIGINT) DESC) AS k
           FROM stock_report_raw)
SELECT sku, design_no, category, size, color, stock_units FROM t WHERE k = 1 AND sku <> ''
