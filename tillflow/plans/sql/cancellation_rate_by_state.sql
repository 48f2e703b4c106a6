-- Share of current lines cancelled per destination state.
SELECT Ship_State, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE Order_Status = 'Cancelled') AS BIGINT) AS cancelled_lines,
       CAST(COUNT(*) FILTER (WHERE Order_Status = 'Cancelled') AS DOUBLE) / COUNT(*) AS cancel_rate
FROM current_lines GROUP BY Ship_State
