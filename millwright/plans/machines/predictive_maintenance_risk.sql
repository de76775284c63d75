WITH r AS (
  SELECT machine_id, count(*) AS n, sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS a
  FROM sensor_readings GROUP BY machine_id
), mt AS (
  SELECT machine_id, max(start_time) AS last_maintenance_date
  FROM maintenance_logs WHERE status = 'Completed' GROUP BY machine_id
), j AS (
  SELECT m.machine_id, m.machine_code, m.machine_name,
         coalesce((CASE WHEN (r.n) = 0 THEN NULL ELSE (((20000 * (r.a) + (r.n)) // (2 * (r.n)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2), 0.00::DECIMAL(18,2)) AS anomaly_rate_percentage,
         mt.last_maintenance_date,
         date_diff('day', mt.last_maintenance_date::DATE, DATE '2026-01-01')::INTEGER AS days_since_last_maintenance
  FROM machines m LEFT JOIN r ON r.machine_id = m.machine_id LEFT JOIN mt ON mt.machine_id = m.machine_id
)
SELECT *, CASE WHEN last_maintenance_date IS NULL THEN 'Critical - Never Serviced'
               WHEN anomaly_rate_percentage > 10 AND days_since_last_maintenance > 180 THEN 'Critical'
               WHEN anomaly_rate_percentage > 5 OR days_since_last_maintenance > 120 THEN 'Elevated'
               ELSE 'Normal' END AS predictive_maintenance_risk_tier
FROM j
