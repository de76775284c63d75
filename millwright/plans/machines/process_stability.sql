WITH s AS (
  SELECT machine_id, count(*) AS total_readings,
         sum(temperature) AS st, count(temperature) AS nt, round(stddev_samp(temperature::DOUBLE), 3) AS sdt,
         sum(vibration) AS sv, count(vibration) AS nv, round(stddev_samp(vibration::DOUBLE), 3) AS sdv,
         sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS a
  FROM sensor_readings GROUP BY machine_id
), j AS (
  SELECT m.machine_id, m.machine_code, m.machine_name, s.total_readings,
         (CASE WHEN (nt) = 0 THEN NULL ELSE (sign(((st) * 1000)::HUGEINT) * ((2 * 1000 * abs(((st) * 1000)::HUGEINT) + 1000 * (nt)) // (2 * 1000 * (nt))))::DECIMAL(38,0) / 1000::DECIMAL(38,3) END)::DECIMAL(18,3) AS avg_temperature, sdt::DECIMAL(18,3) AS temperature_std_dev,
         (CASE WHEN (nv) = 0 THEN NULL ELSE (sign(((sv) * 1000)::HUGEINT) * ((2 * 1000 * abs(((sv) * 1000)::HUGEINT) + 1000 * (nv)) // (2 * 1000 * (nv))))::DECIMAL(38,0) / 1000::DECIMAL(38,3) END)::DECIMAL(18,3) AS avg_vibration, sdv::DECIMAL(18,3) AS vibration_std_dev,
         (CASE WHEN (total_readings) = 0 THEN NULL ELSE (((20000 * (a) + (total_readings)) // (2 * (total_readings)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS anomaly_rate_percentage
  FROM s JOIN machines m ON m.machine_id = s.machine_id
)
SELECT *, CASE WHEN anomaly_rate_percentage > 8 THEN 'Unstable' WHEN anomaly_rate_percentage > 3 THEN 'Watch'
               ELSE 'Stable' END AS process_stability_status
FROM j
