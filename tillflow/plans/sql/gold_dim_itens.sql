-- The items dimension: one row per silver row.
SELECT SKU, Style, Category, Size, ASIN, Price FROM silver_all
