WITH d AS (
  SELECT count(*) AS total_delivered_shipments,
         sum(CASE WHEN actual_arrival_date <= estimated_arrival_date THEN 1 ELSE 0 END)::BIGINT AS on_time_shipments
  FROM shipments
  WHERE status = 'Delivered' AND actual_arrival_date IS NOT NULL AND estimated_arrival_date IS NOT NULL
)
SELECT total_delivered_shipments, on_time_shipments,
       (CASE WHEN (total_delivered_shipments) = 0 THEN NULL ELSE (((20000 * (on_time_shipments) + (total_delivered_shipments)) // (2 * (total_delivered_shipments)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS on_time_delivery_percentage
FROM d
