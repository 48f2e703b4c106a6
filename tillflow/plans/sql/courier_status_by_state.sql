-- How the lines handed to the courier fared per destination state.
WITH t AS (SELECT Ship_State, Delivery_Status = 'Shipped' AS handed,
                  CASE WHEN Order_Status = 'Shipped - Delivered to Buyer' THEN 'delivered'
                       WHEN Order_Status IN ('Shipped', 'Shipping', 'Shipped - Picked Up', 'Shipped - Out for Delivery') THEN 'in transit'
                       ELSE 'undelivered' END AS outcome
           FROM current_lines)
SELECT Ship_State, COUNT(*) AS lines, COUNT(*) FILTER (WHERE handed) AS courier_lines,
       AVG(CAST(outcome = 'delivered' AS DOUBLE)) FILTER (WHERE handed) AS delivered_share,
       AVG(CAST(outcome = 'in transit' AS DOUBLE)) FILTER (WHERE handed) AS in_transit_share,
       AVG(CAST(outcome = 'undelivered' AS DOUBLE)) FILTER (WHERE handed) AS undelivered_share
FROM t GROUP BY Ship_State
