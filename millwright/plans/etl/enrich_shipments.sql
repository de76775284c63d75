WITH s AS (
  SELECT shipment_id, actual_arrival_date,
         (CASE WHEN date_diff('day', estimated_arrival_date, actual_arrival_date) < 0 THEN 0
               ELSE date_diff('day', estimated_arrival_date, actual_arrival_date) END)::INTEGER AS shipment_delay_days
  FROM shipments
)
SELECT shipment_id, shipment_delay_days,
       (CASE WHEN actual_arrival_date IS NULL THEN NULL WHEN shipment_delay_days IS NULL OR shipment_delay_days = 0 THEN 1
             ELSE 0 END)::INTEGER AS on_time_delivery
FROM s
