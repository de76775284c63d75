SELECT purchase_order_line_id, purchase_order_id, item_id, quantity_ordered, quantity_received,
       (CASE WHEN ((quantity_ordered) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((quantity_received) * 1000)::HUGEINT) * sign(((quantity_ordered) * 1000)::HUGEINT) * ((20000 * abs(((quantity_received) * 1000)::HUGEINT) + abs(((quantity_ordered) * 1000)::HUGEINT)) // (2 * abs(((quantity_ordered) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS fulfillment_rate_percentage,
       CASE WHEN quantity_received = 0 THEN 'Not Received' WHEN quantity_received >= quantity_ordered THEN 'Fully Received'
            ELSE 'Partially Received' END AS fulfillment_status
FROM purchase_order_lines l
WHERE EXISTS (SELECT 1 FROM purchase_orders o WHERE o.purchase_order_id = l.purchase_order_id
              AND (o.status IS NULL OR o.status <> 'Cancelled'))
