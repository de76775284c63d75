WITH o AS (SELECT production_order_id, sum(downtime_minutes) AS d FROM production_logs GROUP BY 1),
a AS (
  SELECT count(*) AS total_orders_logged,
         (CASE WHEN count(d) > 0 THEN sum(d) // count(d) END)::BIGINT AS avg_downtime_minutes_per_order,
         sum(CASE WHEN d > 0 THEN 1 ELSE 0 END)::BIGINT AS orders_with_downtime_events
  FROM o
)
SELECT total_orders_logged, avg_downtime_minutes_per_order, orders_with_downtime_events,
       (CASE WHEN (total_orders_logged) = 0 THEN NULL ELSE (((20000 * (orders_with_downtime_events) + (total_orders_logged)) // (2 * (total_orders_logged)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS percent_orders_with_downtime
FROM a
