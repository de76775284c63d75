WITH m AS (
  SELECT date_trunc('month', shipment_date)::DATE AS shipment_month, sum(shipped_quantity)::DECIMAL(24,3) AS total_quantity
  FROM shipments GROUP BY 1
)
SELECT shipment_month, total_quantity, lag(total_quantity) OVER (ORDER BY shipment_month) AS previous_month,
       (total_quantity - lag(total_quantity) OVER (ORDER BY shipment_month))::DECIMAL(25,3) AS monthly_difference
FROM m
