-- Days of stock cover per stock-sheet SKU.
WITH s AS (SELECT * FROM (SELECT regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') AS sku,
                  CASE WHEN regexp_full_match(trim(Stock), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trunc(CAST(trim(Stock) AS DECIMAL(38,6))) AS BIGINT) END AS stock_units,
                  row_number() OVER (PARTITION BY regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g')
                                     ORDER BY CAST("index" AS BIGINT) DESC) AS k
           FROM stock_report_raw) WHERE k = 1 AND sku <> ''),
u AS (SELECT SKU, SUM(Quantity) AS units FROM current_lines WHERE Quantity > 0 GROUP BY SKU),
span AS (SELECT CAST(MAX(Order_Date) - MIN(Order_Date) + 1 AS INTEGER) AS d FROM current_lines WHERE Order_Date IS NOT NULL),
j AS (SELECT s.sku, s.stock_units, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold, span.d AS span_days
      FROM s LEFT JOIN u ON u.SKU = s.sku, span)
SELECT sku, stock_units, units_sold, span_days, units_sold / span_days AS avg_daily_units,
       CASE WHEN stock_units IS NOT NULL AND units_sold <> 0 THEN stock_units / (units_sold / span_days) END AS days_of_cover
FROM j
