-- Rows, batches and last landing per order month; rows without a date form a month of their own.
SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month, count(*) AS rows, count(DISTINCT source_file) AS batches,
       max(landed_at) AS last_landed_at
FROM silver_all GROUP BY 1
