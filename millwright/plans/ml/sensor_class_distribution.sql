SELECT is_anomaly, count(*) AS rows FROM sensor_readings GROUP BY is_anomaly ORDER BY rows DESC
