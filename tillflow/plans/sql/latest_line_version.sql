-- The newest delivered version of every line id.
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY landed_at DESC, source_file DESC) AS k
  FROM order_lines_raw) WHERE k = 1
