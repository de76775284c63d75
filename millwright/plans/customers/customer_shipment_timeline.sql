SELECT customer_id, shipment_id, shipment_date, shipped_quantity,
       (row_number() OVER (PARTITION BY customer_id ORDER BY shipment_date, shipment_id))::INTEGER AS shipment_sequence,
       lag(shipment_date) OVER (PARTITION BY customer_id ORDER BY shipment_date, shipment_id) AS previous_shipment_date
FROM shipments
