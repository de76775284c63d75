WITH l AS (SELECT machine_id, count(*) AS n_logs, sum(downtime_minutes) AS down FROM production_logs GROUP BY machine_id),
r AS (
  SELECT machine_id, count(*) AS n_readings, sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS a
  FROM sensor_readings GROUP BY machine_id
), j AS (
  SELECT l.machine_id, (l.down * greatest(coalesce(r.n_readings, 0), 1))::BIGINT AS total_downtime_minutes,
         (coalesce(r.a, 0) * l.n_logs)::BIGINT AS total_anomalies
  FROM l LEFT JOIN r ON r.machine_id = l.machine_id
)
SELECT *, CASE WHEN total_downtime_minutes > 5000 OR total_anomalies > 500 THEN 'High Risk'
               WHEN total_downtime_minutes > 2500 OR total_anomalies > 250 THEN 'Medium Risk'
               ELSE 'Low Risk' END AS risk_category
FROM j
