-- Each raw ship-state spelling, what silver makes of it, and its volume.
WITH c AS (SELECT ship_state AS raw_state,
                  CASE coalesce(upper(ship_state), 'N/A') WHEN 'RJ' THEN 'RAJSHTHAN' WHEN 'NL' THEN 'NAGALAND'
                       WHEN 'AR' THEN 'ARUNACHAL PRADESH' WHEN 'PB' THEN 'PUNJAB'
                       ELSE coalesce(upper(ship_state), 'N/A') END AS cleaned_state,
                  Order_ID
           FROM order_lines_raw)
SELECT raw_state, cleaned_state, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT Order_ID) AS BIGINT) AS orders,
       COALESCE(cleaned_state <> upper(raw_state), false) AS recoded,
       COALESCE(regexp_full_match(trim(raw_state), '[A-Za-z]{2}'), false) AS looks_like_code
FROM c GROUP BY raw_state, cleaned_state
