WITH s AS (
  SELECT machine_id, avg(temperature)::DOUBLE AS avg_temperature, avg(vibration)::DOUBLE AS avg_vibration,
         avg(pressure)::DOUBLE AS avg_pressure, avg(rpm)::DOUBLE AS avg_rpm, avg(power_kw)::DOUBLE AS avg_power_consumption_kw,
         count(*) AS n, sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS a,
         sum(temperature) AS st, count(temperature) AS nt, sum(vibration) AS sv, count(vibration) AS nv
  FROM sensor_readings GROUP BY machine_id
), sc AS (
  -- score * 10^5 * n * nt * nv as an exact integer numerator over that denominator
  SELECT *,
         CASE WHEN nt > 0 AND nv > 0 THEN
           (10000000::HUGEINT * n * nt * nv - 6000000::HUGEINT * a * nt * nv
            - 50::HUGEINT * (sv * 1000)::HUGEINT * n * nt - 10::HUGEINT * (st * 1000)::HUGEINT * n * nv)
         END AS num,
         (100000::HUGEINT * n * nt * nv) AS den
  FROM s
)
SELECT machine_id, avg_temperature, avg_vibration, avg_pressure, avg_rpm, avg_power_consumption_kw,
       (CASE WHEN (n) = 0 THEN NULL ELSE (((20000 * (a) + (n)) // (2 * (n)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS anomaly_percentage,
       (CASE WHEN num IS NULL THEN NULL
             ELSE (sign(num) * ((2 * 100 * abs(num) + den) // (2 * den)))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2)
         AS machine_health_score,
       (dense_rank() OVER (ORDER BY num::DOUBLE / den::DOUBLE DESC NULLS LAST))::INTEGER AS health_rank
FROM sc
