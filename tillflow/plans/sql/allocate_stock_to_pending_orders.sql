-- Stock handed to pending lines, oldest order first.
WITH s AS (SELECT * FROM (SELECT regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') AS sku,
                  CASE WHEN regexp_full_match(trim(Stock), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trunc(CAST(trim(Stock) AS DECIMAL(38,6))) AS BIGINT) END AS stock_units,
                  row_number() OVER (PARTITION BY regexp_replace(SKU_Code, '^\s+|\s+$', '', 'g') ORDER BY CAST("index" AS BIGINT) DESC) AS k
           FROM stock_report_raw) WHERE k = 1 AND sku <> ''),
p AS (SELECT c.id, c.Order_ID, c.SKU, c.Quantity, greatest(coalesce(s.stock_units, 0), 0) AS stock,
             sum(c.Quantity) OVER (PARTITION BY c.SKU ORDER BY c.Order_Date NULLS LAST, CAST(c.id AS BIGINT)) AS asked
      FROM current_lines c LEFT JOIN s ON s.sku = c.SKU WHERE c.Quantity > 0 AND c.Order_Status LIKE 'Pending%'),
g AS (SELECT *, CAST(greatest(0, least(Quantity, stock - asked + Quantity)) AS BIGINT) AS allocated FROM p)
SELECT id, Order_ID, SKU, Quantity, allocated, Quantity - allocated AS short_units,
       bool_and(Quantity = allocated) OVER (PARTITION BY Order_ID) AS order_complete
FROM g
