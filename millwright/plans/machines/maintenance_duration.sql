WITH j AS (
  SELECT machine_id, date_diff('minute', start_time, end_time) AS m FROM maintenance_logs WHERE end_time IS NOT NULL
)
SELECT machine_id, count(*) AS maintenance_jobs, (sum(m) // count(m))::BIGINT AS average_maintenance_duration_minutes,
       max(m)::BIGINT AS longest_maintenance_duration_minutes
FROM j GROUP BY machine_id
