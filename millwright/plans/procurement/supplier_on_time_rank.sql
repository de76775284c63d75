WITH o AS (
  SELECT supplier_id, count(*) AS total_orders,
         sum(CASE WHEN status = 'Received' THEN 1 ELSE 0 END)::BIGINT AS received_orders,
         sum(CASE WHEN status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived') AND expected_delivery_date < DATE '2026-01-01' THEN 1 ELSE 0 END)::BIGINT AS overdue_open_orders
  FROM purchase_orders WHERE status IS NULL OR status <> 'Cancelled' GROUP BY supplier_id
), j AS (
  SELECT s.supplier_id, s.supplier_code, s.supplier_name, s.quality_rating, o.total_orders, o.received_orders,
         o.overdue_open_orders, (CASE WHEN (o.total_orders) = 0 THEN NULL ELSE (((20000 * (o.overdue_open_orders) + (o.total_orders)) // (2 * (o.total_orders)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS overdue_rate_percentage
  FROM o JOIN suppliers s ON s.supplier_id = o.supplier_id
)
SELECT *, (rank() OVER (ORDER BY overdue_rate_percentage ASC NULLS FIRST))::INTEGER AS on_time_performance_rank FROM j
