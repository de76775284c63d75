WITH o AS (SELECT supplier_id, count(*) AS n FROM purchase_orders GROUP BY supplier_id),
j AS (
  SELECT s.supplier_id, s.supplier_name, coalesce(o.n, 0)::BIGINT AS purchase_order_count
  FROM suppliers s LEFT JOIN o ON o.supplier_id = s.supplier_id
)
SELECT *, (dense_rank() OVER (ORDER BY purchase_order_count DESC))::INTEGER AS frequency_rank FROM j
