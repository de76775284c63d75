SELECT count(*) AS total_purchase_orders, count(DISTINCT supplier_id) AS active_suppliers,
       sum(total_amount)::DECIMAL(26,2) AS total_procurement_spend,
       (CASE WHEN (count(total_amount)) = 0 THEN NULL ELSE (sign(((sum(total_amount)) * 1000)::HUGEINT) * ((2 * 100 * abs(((sum(total_amount)) * 1000)::HUGEINT) + 1000 * (count(total_amount))) // (2 * 1000 * (count(total_amount)))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS average_purchase_order_value,
       min(order_date) AS earliest_order, max(order_date) AS latest_order
FROM purchase_orders
