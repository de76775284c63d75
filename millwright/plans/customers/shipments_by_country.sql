WITH j AS (
  SELECT c.country, count(*) AS total_shipments, sum(s.shipped_quantity)::DECIMAL(24,3) AS total_quantity
  FROM shipments s JOIN customers c ON c.customer_id = s.customer_id GROUP BY c.country
)
SELECT *, (dense_rank() OVER (ORDER BY total_quantity DESC NULLS LAST))::INTEGER AS country_rank FROM j
