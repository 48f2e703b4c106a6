-- Service-level counts of the ten busiest states.
WITH g AS (
  SELECT Ship_State,
         CAST(COUNT(*) FILTER (WHERE Ship_Status = 'Expedited') AS BIGINT) AS Expedited,
         CAST(COUNT(*) FILTER (WHERE Ship_Status = 'Standard') AS BIGINT) AS Standard
  FROM silver_all GROUP BY Ship_State)
SELECT Ship_State, Expedited, Standard,
       CASE WHEN Expedited > Standard THEN 'Expedited' ELSE 'Standard' END AS More_Common_Status
FROM g ORDER BY Expedited + Standard DESC, Ship_State NULLS FIRST LIMIT 10
