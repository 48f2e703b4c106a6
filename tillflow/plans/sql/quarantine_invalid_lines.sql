-- Rows failing validation, with their sorted reasons.
WITH r AS (SELECT s.id, s.Order_ID, s.source_file, s.landed_at,
                  list_sort(list_filter([
                      CASE WHEN s.Order_Date IS NULL THEN 'bad_date' END,
                      CASE WHEN s.Quantity IS NULL OR s.Quantity < 0 THEN 'bad_quantity' END,
                      CASE WHEN o.Amount IS NOT NULL AND s.Amount IS NULL THEN 'bad_amount' END,
                      CASE WHEN o.ship_country IS NULL THEN 'no_address' END], lambda x: x IS NOT NULL)) AS reasons
           FROM (SELECT *, row_number() OVER () AS rn FROM silver_all) s
           JOIN (SELECT *, row_number() OVER () AS rn FROM order_lines_raw) o USING (rn))
SELECT id, Order_ID, source_file, landed_at, reasons FROM r WHERE len(reasons) > 0
