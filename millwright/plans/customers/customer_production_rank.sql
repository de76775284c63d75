WITH o AS (
  SELECT customer_id, sum(actual_quantity)::DECIMAL(24,3) AS total_production, count(*) AS total_orders
  FROM production_orders GROUP BY customer_id
)
SELECT o.customer_id, c.customer_name, total_production, total_orders,
       (dense_rank() OVER (ORDER BY total_production DESC NULLS LAST))::INTEGER AS production_rank
FROM o JOIN customers c ON c.customer_id = o.customer_id
