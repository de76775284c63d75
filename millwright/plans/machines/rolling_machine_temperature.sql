WITH d AS (
  SELECT machine_id, reading_ts::DATE AS reading_date, sum(temperature) AS s, count(temperature) AS n
  FROM sensor_readings GROUP BY 1, 2 HAVING count(temperature) > 0
), m AS (
  -- daily mean scaled by 10^24, truncated; the window mean is then nudged by 10^-21
  SELECT *, ((s * 1000)::HUGEINT * 1000000000000000000000::HUGEINT) // n AS m18 FROM d
), w AS (
  SELECT *, sum(m18) OVER (PARTITION BY machine_id ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ws,
         count(m18) OVER (PARTITION BY machine_id ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wn
  FROM m
)
SELECT machine_id, reading_date, (CASE WHEN (n) = 0 THEN NULL ELSE (sign(((s) * 1000)::HUGEINT) * ((2 * 100 * abs(((s) * 1000)::HUGEINT) + 1000 * (n)) // (2 * 1000 * (n))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS avg_temperature,
       ((sign(ws) * ((2 * (abs(ws) + wn * 1000) + wn * 10000000000000000000000::HUGEINT) // (2 * wn * 10000000000000000000000::HUGEINT)))::DECIMAL(38,0)
         / 100::DECIMAL(38,2))::DECIMAL(18,2) AS rolling_7day_temperature
FROM w
