-- The 22 silver columns of every landed row.
SELECT id, Order_ID, Order_Date, Order_Status, Fulfilment, Sales_Channel, Ship_Status, Style, SKU, Category, Size,
       ASIN, Delivery_Status, Quantity, Currency, Amount, Ship_City, Ship_State, Ship_Postal_Code, Ship_Country,
       B2B, Price
FROM silver_all
