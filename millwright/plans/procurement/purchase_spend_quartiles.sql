SELECT purchase_order_id, po_number, supplier_id, total_amount,
       (ntile(4) OVER (ORDER BY total_amount DESC NULLS LAST, purchase_order_id))::INTEGER AS spend_quartile
FROM purchase_orders
