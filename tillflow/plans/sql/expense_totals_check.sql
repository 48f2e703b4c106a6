-- Receipt and expense sums of the cash sheet against its Total row.
WITH b AS (SELECT * FROM expense_sheet_raw
           WHERE "index" <> '0'
             AND NOT (Recived_Amount IS NULL AND Unnamed_1 IS NULL AND Expance IS NULL AND Unnamed_3 IS NULL)
             AND lower(trim(Recived_Amount)) IS DISTINCT FROM 'total'),
e AS (SELECT 'receipt' AS kind, Unnamed_1 AS a FROM b WHERE Recived_Amount IS NOT NULL
      UNION ALL SELECT 'expense', Unnamed_3 FROM b WHERE Expance IS NOT NULL),
c AS (SELECT kind, SUM(CASE WHEN regexp_full_match(replace(trim(a), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                            THEN CAST(replace(trim(a), ',', '') AS DECIMAL(12,2)) END) AS computed FROM e GROUP BY kind),
t AS (SELECT 'receipt' AS kind, Unnamed_1 AS v FROM expense_sheet_raw WHERE lower(trim(Recived_Amount)) = 'total'
      UNION ALL SELECT 'expense', Unnamed_3 FROM expense_sheet_raw WHERE lower(trim(Recived_Amount)) = 'total'),
s AS (SELECT kind, CASE WHEN regexp_full_match(replace(trim(v), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                        THEN CAST(replace(trim(v), ',', '') AS DECIMAL(12,2)) END AS stated FROM t)
SELECT kind, computed, stated, computed IS NOT DISTINCT FROM stated AS matches FROM c FULL JOIN s USING (kind)
