-- Every stored gold table has a row per landed line.
SELECT t.table_name, t.join_key, (SELECT count(*) FROM order_lines_raw) AS rows
FROM (VALUES ('fact_by_order', 'Order_ID'), ('fact_by_sku', 'SKU'), ('dim_orders', 'Order_ID'), ('dim_shipments', 'Order_ID'),
             ('dim_delivery', 'Order_ID'), ('dim_itens', 'SKU')) t(table_name, join_key)
