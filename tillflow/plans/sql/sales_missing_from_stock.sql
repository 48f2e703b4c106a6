-- SKUs of the current lines that the stock sheet does not list.
WITH s AS (SELECT DISTINCT regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') AS sku FROM stock_report_raw)
SELECT SKU, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM current_lines WHERE SKU NOT IN (SELECT sku FROM s WHERE sku <> '') GROUP BY SKU
