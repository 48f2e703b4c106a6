-- Landing files with sales-batch and empty flags.
SELECT path, CAST(size_bytes AS BIGINT) AS size_bytes, modified_at,
       starts_with(path, 'landing/sales_report/') AND ends_with(path, '.csv') AS is_sales_batch,
       size_bytes = 0 AS is_empty
FROM landing_files
