WITH a AS (
  SELECT machine_id, reading_ts,
         coalesce(reading_ts - lag(reading_ts) OVER w > INTERVAL 8 HOUR, true)::INT AS opens
  FROM sensor_readings WHERE is_anomaly = 1 WINDOW w AS (PARTITION BY machine_id ORDER BY reading_ts)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY reading_ts ROWS UNBOUNDED PRECEDING) AS episode FROM a)
SELECT machine_id, min(reading_ts) AS episode_start, max(reading_ts) AS episode_end,
       epoch_us(max(reading_ts) - min(reading_ts)) // 1000000 AS duration_seconds, count(*) AS anomalies
FROM e GROUP BY machine_id, episode
