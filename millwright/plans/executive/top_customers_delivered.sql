WITH s AS (
  SELECT customer_id, sum(shipped_quantity)::DECIMAL(24,3) AS total_shipped_quantity, count(*) AS total_shipments
  FROM shipments WHERE status = 'Delivered' GROUP BY customer_id
), j AS (
  SELECT s.customer_id, c.customer_name, s.total_shipped_quantity, s.total_shipments
  FROM s JOIN customers c ON c.customer_id = s.customer_id
  ORDER BY s.total_shipped_quantity DESC NULLS LAST, s.customer_id LIMIT 10
)
SELECT customer_id, customer_name, total_shipped_quantity, total_shipments,
       (rank() OVER (ORDER BY total_shipped_quantity DESC NULLS LAST))::INTEGER AS customer_rank
FROM j
