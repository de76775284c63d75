WITH f AS (SELECT production_order_id, max(shift_end_time) AS fin FROM production_logs GROUP BY production_order_id),
j AS (
  SELECT o.production_order_id, f.fin AS actual_finish_time,
         coalesce(greatest((round_even((date_diff('microsecond', o.scheduled_end_date::TIMESTAMP, f.fin) / 60000000.0) * 100.0, 0) / 100.0), 0.0), 0.0)
           AS production_delay_minutes,
         coalesce(o.planned_quantity, 0)::DOUBLE AS pq, coalesce(o.actual_quantity, 0)::DOUBLE AS aq
  FROM production_orders o LEFT JOIN f ON f.production_order_id = o.production_order_id
)
SELECT production_order_id, actual_finish_time, production_delay_minutes, (production_delay_minutes > 0)::INTEGER AS is_delayed,
       (round_even((aq - pq) * 100.0, 0) / 100.0) AS quantity_variance, CASE WHEN pq > 0 THEN (round_even((aq / pq) * 10000.0, 0) / 10000.0) ELSE 0.0 END AS completion_rate
FROM j
