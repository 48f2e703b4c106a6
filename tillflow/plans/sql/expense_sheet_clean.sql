-- Receipt and expense entries of the cash sheet, without header, blank and total rows.
WITH b AS (SELECT * FROM expense_sheet_raw
           WHERE "index" <> '0'
             AND NOT (Recived_Amount IS NULL AND Unnamed_1 IS NULL AND Expance IS NULL AND Unnamed_3 IS NULL)
             AND lower(trim(Recived_Amount)) IS DISTINCT FROM 'total'),
e AS (SELECT 'receipt' AS kind, "index", Recived_Amount AS d, Unnamed_1 AS a FROM b WHERE Recived_Amount IS NOT NULL
      UNION ALL
      SELECT 'expense', "index", Expance, Unnamed_3 FROM b WHERE Expance IS NOT NULL)
SELECT kind, CAST("index" AS INTEGER) AS row_index, trim(d) AS description,
       CASE WHEN regexp_full_match(replace(trim(a), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(trim(a), ',', '') AS DECIMAL(12,2)) END AS amount
FROM e
