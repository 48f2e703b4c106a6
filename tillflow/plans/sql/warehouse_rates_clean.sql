-- One row per service and provider with the typed price and the raw text.
WITH e AS (SELECT "index", 'A' AS provider, trim(Provider_A) AS service, Unnamed_1 AS cell FROM warehouse_rates_raw WHERE "index" <> '0'
           UNION ALL
           SELECT "index", 'B', trim(Provider_A), Provider_B FROM warehouse_rates_raw WHERE "index" <> '0'),
s AS (SELECT *, regexp_replace(trim(cell), '^(₹|Rs)\s*', '') AS v FROM e)
SELECT CAST("index" AS INTEGER) AS row_index, provider, service,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v AS DECIMAL(12,2)) END AS price,
       cell AS price_text
FROM s
