-- Days until order lines have landed with their final status.
WITH v AS (SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST) AS k
           FROM (SELECT DISTINCT "index", landed_at, source_file, Status FROM order_lines_raw)),
final AS (SELECT "index", Status AS final_status, k AS last_k FROM v
          QUALIFY k = max(k) OVER (PARTITION BY "index")),
settled AS (SELECT f."index", f.final_status,
                   COALESCE(max(v.k) FILTER (WHERE v.Status IS DISTINCT FROM f.final_status), 0) + 1 AS settled_k
            FROM final f JOIN v ON v."index" IS NOT DISTINCT FROM f."index" GROUP BY 1, 2),
days AS (SELECT s.final_status, (epoch_us(b.landed_at) - epoch_us(a.landed_at)) / 86400000000.0 AS d
         FROM settled s JOIN v a ON a."index" IS NOT DISTINCT FROM s."index" AND a.k = 1
         JOIN v b ON b."index" IS NOT DISTINCT FROM s."index" AND b.k = s.settled_k)
SELECT final_status, COUNT(*) AS lines, COUNT(*) FILTER (WHERE d > 0) AS changed_lines,
       AVG(d) FILTER (WHERE d > 0) AS avg_days, MEDIAN(d) FILTER (WHERE d > 0) AS median_days, MAX(d) FILTER (WHERE d > 0) AS max_days
FROM days GROUP BY final_status
