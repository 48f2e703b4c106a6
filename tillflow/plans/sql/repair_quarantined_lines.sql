-- Lines that fail validation, with dates and amounts read in their other spellings.
WITH q AS (
    SELECT DISTINCT "index" AS id, s.source_file, s.Order_Date, s.Amount, trim(r."Date", ' ') AS d, CAST(r.landed_at AS DATE) AS landed,
           regexp_replace(trim(r.Amount, ' '), '^(₹|Rs) *', '') AS a,
           s.Order_Date IS NULL AS bad_date, s.Quantity IS NULL OR s.Quantity < 0 AS bad_quantity,
           r.Amount IS NOT NULL AND s.Amount IS NULL AS bad_amount, r.ship_country IS NULL AS no_address
    FROM order_lines_raw r JOIN (SELECT DISTINCT id, source_file, Order_Date, Quantity, Amount FROM silver_all) s
      ON s.id = r."index" AND s.source_file = r.source_file),
p AS (
    SELECT *, try_cast(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN d
                            WHEN regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
                            THEN '20' || split_part(d, '-', 3) || '-' || split_part(d, '-', 1) || '-' || split_part(d, '-', 2) END AS DATE) AS day,
           try_cast(CASE WHEN regexp_full_match(replace(a, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN replace(a, ',', '') END AS DOUBLE) AS num
    FROM q WHERE bad_date OR bad_quantity OR bad_amount OR no_address),
f AS (SELECT *, bad_date AND coalesce(day <= landed, false) AS date_ok, bad_amount AND num IS NOT NULL AS amount_ok FROM p)
SELECT id, source_file, CASE WHEN date_ok THEN day WHEN NOT bad_date THEN Order_Date END AS Order_Date,
       CASE WHEN bad_amount THEN num ELSE Amount END AS Amount,
       list_filter([CASE WHEN amount_ok THEN 'bad_amount' END, CASE WHEN date_ok THEN 'bad_date' END], lambda x: x IS NOT NULL) AS repaired,
       list_filter([CASE WHEN bad_amount AND NOT amount_ok THEN 'bad_amount' END, CASE WHEN bad_date AND NOT date_ok THEN 'bad_date' END,
                    CASE WHEN bad_quantity THEN 'bad_quantity' END, CASE WHEN no_address THEN 'no_address' END], lambda x: x IS NOT NULL) AS remaining
FROM f
