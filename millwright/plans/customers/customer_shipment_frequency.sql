WITH s AS (SELECT customer_id, count(*) AS n, sum(shipped_quantity)::DECIMAL(24,3) AS q FROM shipments GROUP BY customer_id),
j AS (
  SELECT c.customer_id, c.customer_name, coalesce(s.n, 0)::BIGINT AS shipment_count, s.q AS total_quantity
  FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
)
SELECT *, (dense_rank() OVER (ORDER BY shipment_count DESC))::INTEGER AS frequency_rank FROM j
