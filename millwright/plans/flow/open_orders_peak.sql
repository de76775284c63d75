WITH orders AS (
  SELECT DISTINCT production_order_id, item_id, scheduled_start_date AS s, scheduled_end_date AS e
  FROM production_orders WHERE status IS DISTINCT FROM 'Cancelled' AND scheduled_start_date <= scheduled_end_date),
days AS (
  SELECT item_id, day::DATE AS day, count(*) AS n
  FROM (SELECT item_id, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM orders) GROUP BY ALL),
runs AS (
  SELECT *, day - (row_number() OVER (PARTITION BY item_id, n ORDER BY day))::INT AS run FROM days)
SELECT item_id, min(day) AS from_date, max(day) AS to_date, n AS open_orders,
       n = max(n) OVER (PARTITION BY item_id) AS is_peak
FROM runs GROUP BY item_id, n, run
