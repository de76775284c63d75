WITH p AS (
  SELECT purchase_order_id, date_diff('day', order_date, expected_delivery_date)::INTEGER AS days_to_expected_delivery,
         (CASE WHEN status = 'Received' THEN 0 WHEN status = 'Cancelled' THEN NULL WHEN expected_delivery_date IS NULL THEN NULL
               WHEN status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived')
                 THEN greatest(date_diff('day', expected_delivery_date, DATE '2026-01-01'), 0)
               ELSE 0 END)::INTEGER AS supplier_delay_days
  FROM purchase_orders
)
SELECT *, coalesce((supplier_delay_days > 0)::INTEGER, 0) AS supplier_delay FROM p
