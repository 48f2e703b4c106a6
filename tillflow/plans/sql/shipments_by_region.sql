-- Joined fact-to-shipments rows per known country, state and service level.
SELECT s.Ship_Country, s.Ship_State, s.Ship_Status, CAST(COUNT(*) AS BIGINT) AS Total_Shipments
FROM silver_all f JOIN silver_all s ON f.Order_ID = s.Order_ID
WHERE s.Ship_Country <> 'N/A'
GROUP BY s.Ship_Country, s.Ship_State, s.Ship_Status
