WITH c AS (
  SELECT machine_id, maintenance_type, start_time, cost,
         row_number() OVER (PARTITION BY machine_id ORDER BY start_time DESC, maintenance_log_id DESC) AS rn
  FROM maintenance_logs WHERE status = 'Completed'
)
SELECT m.machine_id, m.machine_code, m.machine_name, m.status, c.maintenance_type AS last_maintenance_type,
       c.start_time AS last_maintenance_start, c.cost AS last_maintenance_cost
FROM machines m LEFT JOIN c ON c.machine_id = m.machine_id AND c.rn = 1
