WITH l AS (
  SELECT purchase_order_id, sum(round(quantity_ordered * unit_price, 2)) AS t FROM purchase_order_lines GROUP BY purchase_order_id
)
SELECT p.purchase_order_id, p.po_number, p.supplier_id, p.order_date, p.expected_delivery_date, p.status,
       coalesce(l.t, 0)::DECIMAL(26,2) AS total_amount, p.created_at
FROM purchase_orders p LEFT JOIN l ON l.purchase_order_id = p.purchase_order_id
