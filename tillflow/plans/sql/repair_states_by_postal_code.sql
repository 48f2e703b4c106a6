-- States as delivered and as the majority of their postal area has them.
WITH l AS (SELECT *, trim(Ship_State, ' ') AS own,
                  CASE WHEN regexp_full_match(Ship_Postal_Code, '[0-9]{6}(\.0)?') THEN left(Ship_Postal_Code, 3) END AS area FROM current_lines),
usual AS (SELECT a.area, a.own FROM l a WHERE a.own <> 'N/A' AND a.area IS NOT NULL GROUP BY a.area, a.own
          HAVING count(*) * 2 > (SELECT count(*) FROM l b WHERE b.area = a.area AND b.own <> 'N/A'))
SELECT l.Ship_State, coalesce(usual.own, l.own) AS repaired_state, count(*) AS lines, count(DISTINCT l.Order_ID) AS orders,
       CAST(coalesce(sum(CAST(l.Amount AS DECIMAL(18,2))) FILTER (WHERE l.Quantity > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN usual USING (area) GROUP BY 1, 2
