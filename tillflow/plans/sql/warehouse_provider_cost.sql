-- Monthly cost of shipped and returned goods under each warehouse provider's prices.
WITH g AS (SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS month, CAST(SUM(Quantity) AS BIGINT) AS units,
                  COUNT(DISTINCT Order_ID) AS orders,
                  CAST(COALESCE(SUM(Quantity) FILTER (WHERE Order_Status IN ('Shipped - Returned to Seller',
                       'Shipped - Returning to Seller', 'Shipped - Rejected by Buyer')), 0) AS BIGINT) AS returned_units
           FROM current_lines WHERE Quantity > 0 AND Order_Date IS NOT NULL AND starts_with(Order_Status, 'Shipped') GROUP BY 1),
e AS (SELECT CAST("index" AS INTEGER) AS n, trim(Provider_A) AS service, 'A' AS provider, Unnamed_1 AS cell FROM warehouse_rates_raw WHERE "index" <> '0'
      UNION ALL SELECT CAST("index" AS INTEGER), trim(Provider_A), 'B', Provider_B FROM warehouse_rates_raw WHERE "index" <> '0'),
f AS (SELECT provider, service, TRY_CAST(regexp_replace(trim(cell), '^(₹|Rs)\s*', '') AS DECIMAL(12,2)) AS price
      FROM e QUALIFY row_number() OVER (PARTITION BY provider, service ORDER BY n) = 1),
x AS (SELECT g.*, provider, units * (SELECT price FROM f WHERE f.provider = v.provider AND service = 'Outbound (Per Unit)') AS o,
             orders * (SELECT price FROM f WHERE f.provider = v.provider AND service = 'Pick & Pack (Per Order)') AS p,
             returned_units * (SELECT price FROM f WHERE f.provider = v.provider AND service = 'Returns Processing') AS r
      FROM g, (VALUES ('A'), ('B')) v(provider))
SELECT month, provider, units, orders, returned_units, CAST(o AS DECIMAL(18,2)) AS outbound_cost, CAST(p AS DECIMAL(18,2)) AS pick_pack_cost,
       CAST(r AS DECIMAL(18,2)) AS returns_cost, CAST(o + p + r AS DECIMAL(18,2)) AS total_cost
FROM x
