-- Raw city spellings grouped into normalised names per cleaned state.
WITH r AS (SELECT CASE coalesce(upper(ship_state), 'N/A') WHEN 'RJ' THEN 'RAJSHTHAN' WHEN 'NL' THEN 'NAGALAND'
                       WHEN 'AR' THEN 'ARUNACHAL PRADESH' WHEN 'PB' THEN 'PUNJAB'
                       ELSE coalesce(upper(ship_state), 'N/A') END AS state,
                  regexp_replace(upper(ship_city), '^[\s,.]+|[\s,.]+$', '', 'g') AS city, ship_city
           FROM order_lines_raw WHERE ship_city IS NOT NULL)
SELECT state, city, CAST(COUNT(DISTINCT ship_city) AS BIGINT) AS variants, CAST(COUNT(*) AS BIGINT) AS lines
FROM r WHERE city <> '' GROUP BY state, city
