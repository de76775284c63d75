WITH d AS (
  SELECT machine_id, date_trunc('month', log_date)::DATE AS downtime_month, sum(downtime_minutes)::BIGINT AS total_downtime_minutes
  FROM production_logs GROUP BY 1, 2
)
SELECT m.machine_id, m.machine_code, m.machine_name, d.downtime_month, d.total_downtime_minutes,
       lag(d.total_downtime_minutes) OVER (PARTITION BY d.machine_id ORDER BY d.downtime_month) AS prior_month_downtime,
       (rank() OVER (PARTITION BY d.downtime_month ORDER BY d.total_downtime_minutes DESC NULLS LAST))::INTEGER AS downtime_rank_in_month
FROM d JOIN machines m ON m.machine_id = d.machine_id
