WITH l AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes,
         sum(date_diff('minute', shift_start_time, shift_end_time))::BIGINT AS total_shift_minutes,
         count(*) AS n_logs
  FROM production_logs GROUP BY machine_id
), r AS (
  SELECT m.machine_id, m.machine_code, m.machine_name, m.machine_type, l.total_shift_minutes, l.total_downtime_minutes,
         (CASE WHEN ((total_shift_minutes) * 1)::HUGEINT = 0 THEN NULL ELSE (sign(((total_shift_minutes - total_downtime_minutes) * 1)::HUGEINT) * sign(((total_shift_minutes) * 1)::HUGEINT) * ((20000 * abs(((total_shift_minutes - total_downtime_minutes) * 1)::HUGEINT) + abs(((total_shift_minutes) * 1)::HUGEINT)) // (2 * abs(((total_shift_minutes) * 1)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS utilization_rate_percentage
  FROM l JOIN machines m ON m.machine_id = l.machine_id
)
SELECT *, CASE WHEN utilization_rate_percentage >= 85 THEN 'High' WHEN utilization_rate_percentage >= 70 THEN 'Moderate'
               ELSE 'Low' END AS utilization_tier
FROM r
