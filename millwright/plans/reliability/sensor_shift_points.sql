WITH v AS (
  SELECT machine_id, reading_ts, reading_id, (vibration * 1000)::BIGINT AS k FROM sensor_readings WHERE vibration IS NOT NULL),
sums AS (SELECT machine_id, count(*)::HUGEINT AS n, sum(k) AS t, sum(k::HUGEINT * k) AS q FROM v GROUP BY machine_id),
usual AS (
  SELECT machine_id, (2 * t + n) // (2 * n) AS m, round(sqrt((n * q - t * t) / (n * (n - 1))))::BIGINT AS s
  FROM sums WHERE n > 1),
steps AS (
  SELECT machine_id, reading_ts, reading_id, k, s, unnest(['up', 'down']) AS direction,
         unnest([2 * (k - m) - s, 2 * (m - k) - s])::BIGINT AS step
  FROM v JOIN usual USING (machine_id) WHERE s > 0),
totals AS (SELECT *, sum(step) OVER w AS total, row_number() OVER w AS place FROM steps
  WINDOW w AS (PARTITION BY machine_id, direction ORDER BY reading_ts, reading_id, k ROWS UNBOUNDED PRECEDING)),
levels AS (SELECT *, total - least(0, min(total) OVER w) AS level FROM totals
  WINDOW w AS (PARTITION BY machine_id, direction ORDER BY place ROWS UNBOUNDED PRECEDING)),
zeros AS (SELECT *, sum((level = 0)::INT) OVER w AS drift FROM levels
  WINDOW w AS (PARTITION BY machine_id, direction ORDER BY place ROWS UNBOUNDED PRECEDING))
SELECT machine_id, direction, min(reading_ts) AS started_at, min(reading_ts) FILTER (level > 10 * s) AS signalled_at,
       max(reading_ts) AS ended_at, count(*) AS readings, (max(level) / 2000)::DECIMAL(24,4) AS largest_sum
FROM zeros WHERE level > 0 GROUP BY machine_id, direction, drift HAVING max(level) > 10 * any_value(s)
