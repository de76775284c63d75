WITH c AS (
  SELECT maintenance_log_id, machine_id, maintenance_type, start_time,
         lag(start_time) OVER (PARTITION BY machine_id ORDER BY start_time, maintenance_log_id) AS prior,
         row_number() OVER (PARTITION BY machine_id ORDER BY start_time, maintenance_log_id) AS seq
  FROM maintenance_logs WHERE status = 'Completed'
)
SELECT maintenance_log_id, machine_id, maintenance_type, start_time AS maintenance_date, prior AS prior_maintenance_date,
       date_diff('day', prior::DATE, start_time::DATE)::INTEGER AS days_since_prior_maintenance
FROM c WHERE seq > 1
