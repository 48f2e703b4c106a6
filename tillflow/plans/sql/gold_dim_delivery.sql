-- The delivery dimension: one row per silver row.
SELECT Order_ID, Delivery_Status FROM silver_all
