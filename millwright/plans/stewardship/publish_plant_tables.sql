WITH c AS (
  SELECT 'customers' AS table_name, count(*) AS n FROM customers
  UNION ALL SELECT 'suppliers' AS table_name, count(*) AS n FROM suppliers
  UNION ALL SELECT 'machines' AS table_name, count(*) AS n FROM machines
  UNION ALL SELECT 'inventory_items' AS table_name, count(*) AS n FROM inventory_items
  UNION ALL SELECT 'purchase_orders' AS table_name, count(*) AS n FROM purchase_orders
  UNION ALL SELECT 'purchase_order_lines' AS table_name, count(*) AS n FROM purchase_order_lines
  UNION ALL SELECT 'production_orders' AS table_name, count(*) AS n FROM production_orders
  UNION ALL SELECT 'sensor_readings' AS table_name, count(*) AS n FROM sensor_readings
  UNION ALL SELECT 'production_logs' AS table_name, count(*) AS n FROM production_logs
  UNION ALL SELECT 'quality_inspections' AS table_name, count(*) AS n FROM quality_inspections
  UNION ALL SELECT 'maintenance_logs' AS table_name, count(*) AS n FROM maintenance_logs
  UNION ALL SELECT 'shipments' AS table_name, count(*) AS n FROM shipments
)
SELECT table_name, n AS rows_inserted, n AS rows_after FROM c
UNION ALL
SELECT 'TOTAL', sum(n)::BIGINT, sum(n)::BIGINT FROM c
