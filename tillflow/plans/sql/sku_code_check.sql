-- SKU codes that do not start with their style or end with their size.
WITH t AS (SELECT SKU, Style, Size,
                  Style IS NOT NULL AND starts_with(SKU, Style || '-') AS ok_style,
                  Size IS NOT NULL AND ends_with(SKU, '-' || Size) AS ok_size
           FROM order_lines_raw)
SELECT SKU, Style, Size, CAST(COUNT(*) AS BIGINT) AS rows,
       CASE WHEN Style IS NULL OR Size IS NULL OR (NOT ok_style AND NOT ok_size) THEN 'both'
            WHEN NOT ok_style THEN 'style' ELSE 'size' END AS reason
FROM t WHERE NOT (ok_style AND ok_size) GROUP BY SKU, Style, Size, ok_style, ok_size
