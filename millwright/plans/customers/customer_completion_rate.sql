WITH o AS (
  SELECT customer_id, count(*) AS total_orders, sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END)::BIGINT AS completed_orders
  FROM production_orders GROUP BY customer_id
)
SELECT o.customer_id, c.customer_name, total_orders, completed_orders,
       (CASE WHEN (total_orders) = 0 THEN NULL ELSE (((20000 * (completed_orders) + (total_orders)) // (2 * (total_orders)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS completion_rate
FROM o JOIN customers c ON c.customer_id = o.customer_id
