WITH l AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes,
         sum(date_diff('minute', shift_start_time, shift_end_time))::BIGINT AS total_shift_minutes,
         count(*) AS n_logs
  FROM production_logs GROUP BY machine_id
), mt AS (
  SELECT machine_id, sum(cost) AS c, count(*) AS n FROM maintenance_logs GROUP BY machine_id
)
SELECT m.machine_id, m.machine_code, m.machine_name, m.machine_type, m.status,
       coalesce(l.total_units_produced, 0)::DECIMAL(24,3) AS total_units_produced,
       coalesce(l.total_downtime_minutes, 0)::BIGINT AS total_downtime_minutes,
       CASE WHEN l.n_logs IS NOT NULL THEN (CASE WHEN ((total_shift_minutes) * 1)::HUGEINT = 0 THEN NULL ELSE (sign(((total_shift_minutes - total_downtime_minutes) * 1)::HUGEINT) * sign(((total_shift_minutes) * 1)::HUGEINT) * ((20000 * abs(((total_shift_minutes - total_downtime_minutes) * 1)::HUGEINT) + abs(((total_shift_minutes) * 1)::HUGEINT)) // (2 * abs(((total_shift_minutes) * 1)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) END AS capacity_utilization_percentage,
       coalesce(mt.c, 0)::DECIMAL(22,2) AS total_maintenance_cost,
       coalesce(mt.n, 0)::BIGINT AS total_maintenance_events
FROM machines m LEFT JOIN l ON l.machine_id = m.machine_id LEFT JOIN mt ON mt.machine_id = m.machine_id
