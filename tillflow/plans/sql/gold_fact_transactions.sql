-- The transactions fact: one row per silver row.
SELECT id AS Transaction_ID, Order_ID, SKU, Quantity, Amount FROM silver_all
