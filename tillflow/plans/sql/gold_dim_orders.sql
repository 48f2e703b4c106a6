-- The orders dimension: one row per silver row.
SELECT Order_ID, Order_Date, Order_Status, Fulfilment, Sales_Channel, B2B, Currency FROM silver_all
