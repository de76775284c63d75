SELECT 'reading_id' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT reading_id::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE reading_id IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'machine_id' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT machine_id::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE machine_id IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'temperature' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT temperature::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE temperature IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'vibration' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT vibration::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE vibration IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'pressure' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT pressure::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE pressure IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'rpm' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT rpm::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE rpm IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'power_kw' AS column_name,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM (SELECT power_kw::DOUBLE AS x, is_anomaly::DOUBLE AS y FROM sensor_readings WHERE power_kw IS NOT NULL AND is_anomaly IS NOT NULL)
UNION ALL
SELECT 'is_anomaly' AS column_name,
       CASE WHEN stddev_samp(x) > 0 THEN 1.0::DOUBLE END AS r
FROM (SELECT is_anomaly::DOUBLE AS x FROM sensor_readings WHERE is_anomaly IS NOT NULL)
