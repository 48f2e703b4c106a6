-- Expedited and Standard order counts per state at order grain.
WITH g AS (SELECT Ship_State,
                  CAST(COUNT(DISTINCT Order_ID) FILTER (WHERE Ship_Status = 'Expedited') AS BIGINT) AS Expedited,
                  CAST(COUNT(DISTINCT Order_ID) FILTER (WHERE Ship_Status = 'Standard') AS BIGINT) AS Standard
           FROM current_lines GROUP BY Ship_State)
SELECT Ship_State, Expedited, Standard,
       CASE WHEN Expedited > Standard THEN 'Expedited' ELSE 'Standard' END AS More_Common_Status
FROM g
