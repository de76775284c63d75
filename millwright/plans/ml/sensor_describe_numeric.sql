SELECT 'reading_id' AS column_name, count(reading_id) AS count, avg(reading_id::DOUBLE) AS mean, stddev_samp(reading_id::DOUBLE) AS std,
       min(reading_id::DOUBLE) AS min, quantile_cont(reading_id::DOUBLE, 0.25) AS p25, quantile_cont(reading_id::DOUBLE, 0.5) AS p50,
       quantile_cont(reading_id::DOUBLE, 0.75) AS p75, max(reading_id::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'machine_id' AS column_name, count(machine_id) AS count, avg(machine_id::DOUBLE) AS mean, stddev_samp(machine_id::DOUBLE) AS std,
       min(machine_id::DOUBLE) AS min, quantile_cont(machine_id::DOUBLE, 0.25) AS p25, quantile_cont(machine_id::DOUBLE, 0.5) AS p50,
       quantile_cont(machine_id::DOUBLE, 0.75) AS p75, max(machine_id::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'temperature' AS column_name, count(temperature) AS count, avg(temperature::DOUBLE) AS mean, stddev_samp(temperature::DOUBLE) AS std,
       min(temperature::DOUBLE) AS min, quantile_cont(temperature::DOUBLE, 0.25) AS p25, quantile_cont(temperature::DOUBLE, 0.5) AS p50,
       quantile_cont(temperature::DOUBLE, 0.75) AS p75, max(temperature::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'vibration' AS column_name, count(vibration) AS count, avg(vibration::DOUBLE) AS mean, stddev_samp(vibration::DOUBLE) AS std,
       min(vibration::DOUBLE) AS min, quantile_cont(vibration::DOUBLE, 0.25) AS p25, quantile_cont(vibration::DOUBLE, 0.5) AS p50,
       quantile_cont(vibration::DOUBLE, 0.75) AS p75, max(vibration::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'pressure' AS column_name, count(pressure) AS count, avg(pressure::DOUBLE) AS mean, stddev_samp(pressure::DOUBLE) AS std,
       min(pressure::DOUBLE) AS min, quantile_cont(pressure::DOUBLE, 0.25) AS p25, quantile_cont(pressure::DOUBLE, 0.5) AS p50,
       quantile_cont(pressure::DOUBLE, 0.75) AS p75, max(pressure::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'rpm' AS column_name, count(rpm) AS count, avg(rpm::DOUBLE) AS mean, stddev_samp(rpm::DOUBLE) AS std,
       min(rpm::DOUBLE) AS min, quantile_cont(rpm::DOUBLE, 0.25) AS p25, quantile_cont(rpm::DOUBLE, 0.5) AS p50,
       quantile_cont(rpm::DOUBLE, 0.75) AS p75, max(rpm::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'power_kw' AS column_name, count(power_kw) AS count, avg(power_kw::DOUBLE) AS mean, stddev_samp(power_kw::DOUBLE) AS std,
       min(power_kw::DOUBLE) AS min, quantile_cont(power_kw::DOUBLE, 0.25) AS p25, quantile_cont(power_kw::DOUBLE, 0.5) AS p50,
       quantile_cont(power_kw::DOUBLE, 0.75) AS p75, max(power_kw::DOUBLE) AS max
FROM sensor_readings
UNION ALL
SELECT 'is_anomaly' AS column_name, count(is_anomaly) AS count, avg(is_anomaly::DOUBLE) AS mean, stddev_samp(is_anomaly::DOUBLE) AS std,
       min(is_anomaly::DOUBLE) AS min, quantile_cont(is_anomaly::DOUBLE, 0.25) AS p25, quantile_cont(is_anomaly::DOUBLE, 0.5) AS p50,
       quantile_cont(is_anomaly::DOUBLE, 0.75) AS p75, max(is_anomaly::DOUBLE) AS max
FROM sensor_readings
