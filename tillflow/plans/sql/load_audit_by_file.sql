-- Per sales batch: rows, distinct lines, exact repeats, restated and late lines.
WITH f AS (SELECT r.*, MIN(landed_at) OVER (PARTITION BY "index") AS first_landed FROM order_lines_raw r),
s AS (SELECT f.*, l.modified_at AS mod,
             CASE WHEN regexp_full_match(f."Date", '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast('20' || substr(f."Date", 7, 2) || '-' || substr(f."Date", 1, 2) || '-' || substr(f."Date", 4, 2) AS DATE) END AS od
      FROM f LEFT JOIN landing_files l ON l.path = f.source_file),
p AS (SELECT source_file, COUNT(*) AS rows, COUNT(DISTINCT "index") AS distinct_lines,
             COUNT(DISTINCT "index") FILTER (WHERE first_landed < landed_at) AS restated_lines,
             COUNT(DISTINCT "index") FILTER (WHERE od IS NOT NULL AND od < CAST(mod AT TIME ZONE 'UTC' AS DATE) - INTERVAL 7 DAY) AS late_lines
      FROM s GROUP BY source_file),
u AS (SELECT source_file, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_lines_raw) GROUP BY source_file)
SELECT l.path, CAST(l.size_bytes AS BIGINT) AS size_bytes, l.modified_at, CAST(COALESCE(p.rows, 0) AS BIGINT) AS rows,
       CAST(COALESCE(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(COALESCE(p.rows - u.distinct_rows, 0) AS BIGINT) AS exact_repeats,
       CAST(COALESCE(p.restated_lines, 0) AS BIGINT) AS restated_lines, CAST(COALESCE(p.late_lines, 0) AS BIGINT) AS late_lines
FROM landing_files l LEFT JOIN p ON p.source_file = l.path LEFT JOIN u ON u.source_file = l.path
WHERE starts_with(l.path, 'landing/sales_report/') AND ends_with(l.path, '.csv')
