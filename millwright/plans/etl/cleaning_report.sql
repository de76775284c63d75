SELECT table_name, column_name, issue, rows::BIGINT AS rows FROM (
SELECT 'sensor_readings' AS table_name, 'reading_id' AS column_name, 'null_filled' AS issue, count(*) - count(reading_id) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'machine_id' AS column_name, 'null_filled' AS issue, count(*) - count(machine_id) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'reading_ts' AS column_name, 'null_filled' AS issue, count(*) - count(reading_ts) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'temperature' AS column_name, 'null_filled' AS issue, count(*) - count(temperature) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'vibration' AS column_name, 'null_filled' AS issue, count(*) - count(vibration) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'pressure' AS column_name, 'null_filled' AS issue, count(*) - count(pressure) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'rpm' AS column_name, 'null_filled' AS issue, count(*) - count(rpm) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'power_kw' AS column_name, 'null_filled' AS issue, count(*) - count(power_kw) AS rows FROM sensor_readings UNION ALL SELECT 'sensor_readings' AS table_name, 'is_anomaly' AS column_name, 'null_filled' AS issue, count(*) - count(is_anomaly) AS rows FROM sensor_readings
UNION ALL SELECT 'sensor_readings', '*', 'exact_duplicate', (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM (SELECT DISTINCT reading_id, machine_id, reading_ts, temperature, vibration, pressure, rpm, power_kw, is_anomaly FROM sensor_readings))
UNION ALL SELECT 'sensor_readings', 'reading_id', 'key_duplicate', (SELECT count(*) FROM (SELECT DISTINCT reading_id, machine_id, reading_ts, temperature, vibration, pressure, rpm, power_kw, is_anomaly FROM sensor_readings)) - (SELECT count(*) FROM (SELECT DISTINCT reading_id FROM sensor_readings))
UNION ALL SELECT 'production_orders' AS table_name, 'production_order_id' AS column_name, 'null_filled' AS issue, count(*) - count(production_order_id) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'production_order_number' AS column_name, 'null_filled' AS issue, count(*) - count(production_order_number) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'item_id' AS column_name, 'null_filled' AS issue, count(*) - count(item_id) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'customer_id' AS column_name, 'null_filled' AS issue, count(*) - count(customer_id) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'planned_quantity' AS column_name, 'null_filled' AS issue, count(*) - count(planned_quantity) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'actual_quantity' AS column_name, 'null_filled' AS issue, count(*) - count(actual_quantity) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'scheduled_start_date' AS column_name, 'null_filled' AS issue, count(*) - count(scheduled_start_date) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'scheduled_end_date' AS column_name, 'null_filled' AS issue, count(*) - count(scheduled_end_date) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'status' AS column_name, 'null_filled' AS issue, count(*) - count(status) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'priority' AS column_name, 'null_filled' AS issue, count(*) - count(priority) AS rows FROM production_orders UNION ALL SELECT 'production_orders' AS table_name, 'created_at' AS column_name, 'null_filled' AS issue, count(*) - count(created_at) AS rows FROM production_orders
UNION ALL SELECT 'production_orders', '*', 'exact_duplicate', (SELECT count(*) FROM production_orders) - (SELECT count(*) FROM (SELECT DISTINCT production_order_id, production_order_number, item_id, customer_id, planned_quantity, actual_quantity, scheduled_start_date, scheduled_end_date, status, priority, created_at FROM production_orders))
UNION ALL SELECT 'production_orders', 'production_order_id', 'key_duplicate', (SELECT count(*) FROM (SELECT DISTINCT production_order_id, production_order_number, item_id, customer_id, planned_quantity, actual_quantity, scheduled_start_date, scheduled_end_date, status, priority, created_at FROM production_orders)) - (SELECT count(*) FROM (SELECT DISTINCT production_order_id FROM production_orders))
UNION ALL SELECT 'production_logs' AS table_name, 'production_log_id' AS column_name, 'null_filled' AS issue, count(*) - count(production_log_id) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'production_order_id' AS column_name, 'null_filled' AS issue, count(*) - count(production_order_id) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'machine_id' AS column_name, 'null_filled' AS issue, count(*) - count(machine_id) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'operator_id' AS column_name, 'null_filled' AS issue, count(*) - count(operator_id) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'log_date' AS column_name, 'null_filled' AS issue, count(*) - count(log_date) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'shift_start_time' AS column_name, 'null_filled' AS issue, count(*) - count(shift_start_time) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'shift_end_time' AS column_name, 'null_filled' AS issue, count(*) - count(shift_end_time) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'units_produced' AS column_name, 'null_filled' AS issue, count(*) - count(units_produced) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'units_scrapped' AS column_name, 'null_filled' AS issue, count(*) - count(units_scrapped) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'downtime_minutes' AS column_name, 'null_filled' AS issue, count(*) - count(downtime_minutes) AS rows FROM production_logs UNION ALL SELECT 'production_logs' AS table_name, 'notes' AS column_name, 'null_filled' AS issue, count(*) - count(notes) AS rows FROM production_logs
UNION ALL SELECT 'production_logs', '*', 'exact_duplicate', (SELECT count(*) FROM production_logs) - (SELECT count(*) FROM (SELECT DISTINCT production_log_id, production_order_id, machine_id, operator_id, log_date, shift_start_time, shift_end_time, units_produced, units_scrapped, downtime_minutes, notes FROM production_logs))
UNION ALL SELECT 'production_logs', 'production_log_id', 'key_duplicate', (SELECT count(*) FROM (SELECT DISTINCT production_log_id, production_order_id, machine_id, operator_id, log_date, shift_start_time, shift_end_time, units_produced, units_scrapped, downtime_minutes, notes FROM production_logs)) - (SELECT count(*) FROM (SELECT DISTINCT production_log_id FROM production_logs))
UNION ALL SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'null_filled' AS issue, count(*) - count(shipment_id) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'shipment_number' AS column_name, 'null_filled' AS issue, count(*) - count(shipment_number) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'production_order_id' AS column_name, 'null_filled' AS issue, count(*) - count(production_order_id) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'customer_id' AS column_name, 'null_filled' AS issue, count(*) - count(customer_id) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'shipped_quantity' AS column_name, 'null_filled' AS issue, count(*) - count(shipped_quantity) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'shipment_date' AS column_name, 'null_filled' AS issue, count(*) - count(shipment_date) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'estimated_arrival_date' AS column_name, 'null_filled' AS issue, count(*) - count(estimated_arrival_date) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'actual_arrival_date' AS column_name, 'null_filled' AS issue, count(*) - count(actual_arrival_date) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'carrier' AS column_name, 'null_filled' AS issue, count(*) - count(carrier) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'tracking_number' AS column_name, 'null_filled' AS issue, count(*) - count(tracking_number) AS rows FROM shipments UNION ALL SELECT 'shipments' AS table_name, 'status' AS column_name, 'null_filled' AS issue, count(*) - count(status) AS rows FROM shipments
UNION ALL SELECT 'shipments', '*', 'exact_duplicate', (SELECT count(*) FROM shipments) - (SELECT count(*) FROM (SELECT DISTINCT shipment_id, shipment_number, production_order_id, customer_id, shipped_quantity, shipment_date, estimated_arrival_date, actual_arrival_date, carrier, tracking_number, status FROM shipments))
UNION ALL SELECT 'shipments', 'shipment_id', 'key_duplicate', (SELECT count(*) FROM (SELECT DISTINCT shipment_id, shipment_number, production_order_id, customer_id, shipped_quantity, shipment_date, estimated_arrival_date, actual_arrival_date, carrier, tracking_number, status FROM shipments)) - (SELECT count(*) FROM (SELECT DISTINCT shipment_id FROM shipments))
) WHERE rows > 0
