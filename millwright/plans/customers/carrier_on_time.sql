WITH c AS (
  SELECT carrier, count(*) AS total_shipments,
         sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS delivered_shipments,
         sum(CASE WHEN status = 'Delivered' AND actual_arrival_date <= estimated_arrival_date THEN 1 ELSE 0 END)::BIGINT AS on_time_deliveries,
         sum(CASE WHEN actual_arrival_date IS NOT NULL THEN date_diff('day', shipment_date, actual_arrival_date) END) AS st,
         count(CASE WHEN actual_arrival_date IS NOT NULL THEN 1 END) AS nt
  FROM shipments GROUP BY carrier
)
SELECT coalesce(carrier, 'Unknown') AS carrier, total_shipments, delivered_shipments, on_time_deliveries,
       (CASE WHEN (delivered_shipments) = 0 THEN NULL ELSE (((20000 * (on_time_deliveries) + (delivered_shipments)) // (2 * (delivered_shipments)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS on_time_rate_percentage,
       (CASE WHEN nt > 0 THEN st // nt END)::BIGINT AS avg_transit_days
FROM c
