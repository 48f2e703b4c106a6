-- Rows and dropped exact copies per landing batch.
WITH d AS (SELECT source_file, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_lines_raw) GROUP BY source_file),
r AS (SELECT source_file, COUNT(*) AS rows FROM order_lines_raw GROUP BY source_file)
SELECT r.source_file, CAST(r.rows AS BIGINT) AS rows, CAST(r.rows - d.distinct_rows AS BIGINT) AS dropped_copies
FROM r JOIN d USING (source_file)
