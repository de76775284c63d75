WITH repairs AS (
  SELECT DISTINCT maintenance_log_id, machine_id, start_time FROM maintenance_logs
  WHERE maintenance_type IN ('Corrective', 'Emergency')),
usual AS (
  SELECT machine_id, count(*) AS n, count(*) FILTER (is_anomaly = 1) AS a FROM sensor_readings GROUP BY machine_id),
near AS (
  SELECT maintenance_log_id, any_value(r.machine_id) AS machine_id, any_value(start_time) AS start_time,
         count(*) FILTER (reading_ts >= start_time - INTERVAL 7 DAY) AS n,
         count(*) FILTER (reading_ts >= start_time - INTERVAL 7 DAY AND is_anomaly = 1) AS a,
         max(reading_ts) FILTER (is_anomaly = 1) AS last_anomaly_ts
  FROM repairs r LEFT JOIN sensor_readings s ON s.machine_id = r.machine_id AND s.reading_ts < r.start_time
  GROUP BY maintenance_log_id)
SELECT maintenance_log_id, machine_id, start_time, near.n AS readings_before, near.a AS anomalies_before,
       CASE WHEN near.n > 0 THEN (200000000 * near.a // near.n + 10000) // 20000 / 100 END::DECIMAL(18,2) AS anomaly_rate_before,
       CASE WHEN usual.n > 0 THEN (200000000 * usual.a // usual.n + 10000) // 20000 / 100 END::DECIMAL(18,2) AS usual_anomaly_rate,
       last_anomaly_ts
FROM near LEFT JOIN usual USING (machine_id)
