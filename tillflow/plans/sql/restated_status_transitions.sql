-- Status changes between consecutive delivered versions of each line.
WITH v AS (SELECT "index", landed_at, arg_max(Status, source_file) AS Status FROM order_lines_raw GROUP BY 1, 2),
p AS (SELECT "index", lag(Status) OVER w AS from_status, Status AS to_status, row_number() OVER w AS k
      FROM v WINDOW w AS (PARTITION BY "index" ORDER BY landed_at))
SELECT from_status, to_status, CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT "index") AS BIGINT) AS lines
FROM p WHERE k > 1 GROUP BY 1, 2
