WITH s AS (SELECT DISTINCT shipment_id, production_order_id, customer_id, shipment_date, status FROM shipments),
finals AS (
  SELECT s.shipment_id, q.inspection_id, q.result, q.inspector_operator_id,
    row_number() OVER (PARTITION BY s.shipment_id ORDER BY q.inspection_ts DESC, q.inspection_id DESC) AS n
  FROM s JOIN quality_inspections q ON q.production_order_id = s.production_order_id
    AND q.inspection_type = 'FinalInspection' AND CAST(q.inspection_ts AS DATE) <= s.shipment_date),
made AS (
  SELECT production_order_id, count(DISTINCT machine_id) AS machines, count(DISTINCT operator_id) AS people
  FROM production_logs GROUP BY ALL),
names AS (SELECT operator_id, min(full_name) AS full_name FROM operators GROUP BY ALL)
SELECT s.*, coalesce(machines, 0) AS machines_used, coalesce(people, 0) AS operators_used,
  f.inspection_id AS final_inspection_id, f.result AS final_result, full_name AS inspector_name,
  CASE WHEN f.inspection_id IS NULL THEN 'Not inspected' WHEN f.result = 'Pass' THEN 'Passed' ELSE 'Not passed' END AS release_status
FROM s LEFT JOIN made USING (production_order_id) LEFT JOIN finals f ON f.shipment_id = s.shipment_id AND f.n = 1
LEFT JOIN names ON names.operator_id = f.inspector_operator_id
