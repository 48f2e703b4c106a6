-- Share of shipped current lines that came back, per category.
SELECT Category, CAST(COUNT(*) AS BIGINT) AS shipped_lines,
       CAST(COUNT(*) FILTER (WHERE Order_Status IN ('Shipped - Returned to Seller', 'Shipped - Returning to Seller',
                                                    'Shipped - Rejected by Buyer')) AS BIGINT) AS returned_lines,
       CAST(COUNT(*) FILTER (WHERE Order_Status IN ('Shipped - Returned to Seller', 'Shipped - Returning to Seller',
                                                    'Shipped - Rejected by Buyer')) AS DOUBLE) / COUNT(*) AS return_rate
FROM current_lines WHERE starts_with(Order_Status, 'Shipped') GROUP BY Category
