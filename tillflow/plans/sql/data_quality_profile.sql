-- Rows, NULLs, distinct values and values silver cannot parse, per raw report column.
WITH l AS (SELECT * FROM (SELECT "index", Order_ID, "Date", Status, Fulfilment, Sales_Channel, ship_service_level, Style, SKU, Category, Size, ASIN, Courier_Status, Qty, currency, Amount, ship_city, ship_state, ship_postal_code, ship_country, promotion_ids, B2B, fulfilled_by, Unnamed_22 FROM order_lines_raw)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN ("index", Order_ID, "Date", Status, Fulfilment, Sales_Channel, ship_service_level, Style, SKU, Category, Size, ASIN, Courier_Status, Qty, currency, Amount, ship_city, ship_state, ship_postal_code, ship_country, promotion_ids, B2B, fulfilled_by, Unnamed_22)))
SELECT column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(value) AS BIGINT) AS null_count,
       CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_count,
       CAST(COUNT(*) FILTER (WHERE value IS NOT NULL AND (
            (column_name = 'Date' AND NOT COALESCE(regexp_full_match(value, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                 AND try_cast('20' || substr(value, 7, 2) || '-' || substr(value, 1, 2) || '-' || substr(value, 4, 2) AS DATE) IS NOT NULL, false))
         OR (column_name = 'Qty' AND try_cast(nullif(regexp_extract(value, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL)
         OR (column_name = 'Amount' AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
       )) AS BIGINT) AS invalid_count
FROM l GROUP BY column_name
