SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_shipments,
       sum(shipped_quantity)::DECIMAL(24,3) AS total_shipped_quantity,
       (CASE WHEN (count(shipped_quantity)) = 0 THEN NULL ELSE (sign(((sum(shipped_quantity)) * 1000)::HUGEINT) * ((2 * 100 * abs(((sum(shipped_quantity)) * 1000)::HUGEINT) + 1000 * (count(shipped_quantity))) // (2 * 1000 * (count(shipped_quantity)))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS average_shipment_quantity,
       min(shipment_date) AS first_shipment, max(shipment_date) AS latest_shipment
FROM shipments
