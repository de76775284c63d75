WITH m AS (SELECT machine_id, max(start_time) AS last FROM maintenance_logs WHERE status = 'Completed' GROUP BY machine_id),
j AS (
  SELECT x.machine_id, m.last AS last_maintenance_date,
         floor(date_diff('microsecond', m.last, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0)::INTEGER AS days_since_last_maintenance
  FROM machines x LEFT JOIN m ON m.machine_id = x.machine_id
)
SELECT *, CASE WHEN last_maintenance_date IS NULL OR days_since_last_maintenance > 180 THEN 1 ELSE 0 END AS maintenance_overdue FROM j
