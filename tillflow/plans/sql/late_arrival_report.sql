-- Lines and orders per bucket of days between order date and first landing.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file) AS k
                          FROM silver_all) WHERE k = 1 AND Order_Date IS NOT NULL),
d AS (SELECT id, Order_ID, CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - Order_Date AS BIGINT) AS lag FROM f)
SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag <= 7 THEN '2-7'
            WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders
FROM d GROUP BY 1
