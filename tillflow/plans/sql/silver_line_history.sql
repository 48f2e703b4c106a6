-- Periods of equal silver values over each line's versions, one version per landing time.
WITH v AS (SELECT * EXCLUDE (k, promotion_ids, source_file) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, landed_at ORDER BY source_file DESC) AS k FROM silver_all) WHERE k = 1),
s AS (SELECT row(*COLUMNS(* EXCLUDE (landed_at))) AS line, * FROM v),
c AS (SELECT * FROM (SELECT *, row_number() OVER w = 1 OR line IS DISTINCT FROM lag(line) OVER w AS changed
                     FROM s WINDOW w AS (PARTITION BY id ORDER BY landed_at)) WHERE changed)
SELECT * EXCLUDE (line, changed, landed_at), landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
FROM c
