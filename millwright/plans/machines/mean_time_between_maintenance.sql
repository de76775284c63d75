WITH g AS (
  SELECT machine_id,
         date_diff('hour', lag(start_time) OVER (PARTITION BY machine_id ORDER BY start_time, maintenance_log_id), start_time) AS h,
         row_number() OVER (PARTITION BY machine_id ORDER BY start_time, maintenance_log_id) AS seq
  FROM maintenance_logs
)
SELECT machine_id, count(*) AS maintenance_events,
       ((sum(h) // count(h))::BIGINT)::DECIMAL(18,2) AS mean_time_between_maintenance_hours
FROM g WHERE seq > 1 GROUP BY machine_id
