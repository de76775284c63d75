SELECT 'reading_id' AS column_name, count(*) AS rows, (count(*) - count(reading_id))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'machine_id' AS column_name, count(*) AS rows, (count(*) - count(machine_id))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'reading_ts' AS column_name, count(*) AS rows, (count(*) - count(reading_ts))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS rows, (count(*) - count(temperature))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'vibration' AS column_name, count(*) AS rows, (count(*) - count(vibration))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'pressure' AS column_name, count(*) AS rows, (count(*) - count(pressure))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'rpm' AS column_name, count(*) AS rows, (count(*) - count(rpm))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'power_kw' AS column_name, count(*) AS rows, (count(*) - count(power_kw))::BIGINT AS nulls FROM sensor_readings
UNION ALL
SELECT 'is_anomaly' AS column_name, count(*) AS rows, (count(*) - count(is_anomaly))::BIGINT AS nulls FROM sensor_readings
