WITH l AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes,
         sum(date_diff('minute', shift_start_time, shift_end_time))::BIGINT AS total_shift_minutes,
         count(*) AS n_logs
  FROM production_logs GROUP BY machine_id
)
SELECT m.machine_id, m.machine_code, m.machine_name, m.machine_type, m.status, l.total_units_produced, l.total_downtime_minutes,
       (dense_rank() OVER (ORDER BY l.total_units_produced DESC NULLS LAST))::INTEGER AS output_rank,
       (dense_rank() OVER (ORDER BY l.total_downtime_minutes ASC NULLS FIRST))::INTEGER AS reliability_rank,
       (ntile(4) OVER (ORDER BY l.total_units_produced DESC NULLS LAST, m.machine_id))::INTEGER AS output_quartile
FROM l JOIN machines m ON m.machine_id = l.machine_id
