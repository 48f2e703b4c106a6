-- Expedited and Standard shipment rows per state and the more common one.
SELECT Ship_State,
       CAST(COUNT(*) FILTER (WHERE Ship_Status = 'Expedited') AS BIGINT) AS Expedited,
       CAST(COUNT(*) FILTER (WHERE Ship_Status = 'Standard') AS BIGINT) AS Standard,
       CASE WHEN COUNT(*) FILTER (WHERE Ship_Status = 'Expedited') > COUNT(*) FILTER (WHERE Ship_Status = 'Standard')
            THEN 'Expedited' ELSE 'Standard' END AS More_Common_Status
FROM silver_all GROUP BY Ship_State
