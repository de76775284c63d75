WITH s AS (
  SELECT customer_id, sum(shipped_quantity)::DECIMAL(24,3) AS total_shipped_quantity, count(*) AS total_shipments
  FROM shipments GROUP BY customer_id
)
SELECT s.customer_id, c.customer_name, total_shipped_quantity, total_shipments,
       (dense_rank() OVER (ORDER BY total_shipped_quantity DESC NULLS LAST))::INTEGER AS customer_rank
FROM s JOIN customers c ON c.customer_id = s.customer_id
