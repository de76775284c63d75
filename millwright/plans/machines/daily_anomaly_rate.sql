WITH d AS (
  SELECT reading_ts::DATE AS reading_date, count(*) AS total_readings,
         sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END)::BIGINT AS total_anomalies
  FROM sensor_readings GROUP BY 1
)
SELECT *, (CASE WHEN (total_readings) = 0 THEN NULL ELSE (((20000 * (total_anomalies) + (total_readings)) // (2 * (total_readings)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS daily_anomaly_percentage FROM d
