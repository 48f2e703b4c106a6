-- Orders, lines and revenue per normalised six-digit postal code.
WITH t AS (SELECT regexp_replace(trim(Ship_Postal_Code), '\.0$', '') AS postal_code, Order_ID, Amount
           FROM current_lines WHERE Quantity > 0 AND Ship_Postal_Code <> 'N/A')
SELECT postal_code, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM t WHERE regexp_full_match(postal_code, '[0-9]{6}') GROUP BY postal_code
