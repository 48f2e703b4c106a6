-- The shipments dimension: one row per silver row.
SELECT Order_ID, Ship_Status, Ship_City, Ship_State, Ship_Postal_Code, Ship_Country FROM silver_all
