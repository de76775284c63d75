WITH s AS (
  SELECT customer_id, date_diff('day', shipment_date, actual_arrival_date) AS d
  FROM shipments WHERE actual_arrival_date IS NOT NULL
), g AS (
  SELECT customer_id, count(*) AS total_shipments, ((sum(d) // count(d))::BIGINT)::DECIMAL(18,2) AS average_delivery_days,
         min(d)::INTEGER AS fastest_delivery, max(d)::INTEGER AS slowest_delivery
  FROM s GROUP BY customer_id
)
SELECT g.customer_id, c.customer_name, total_shipments, average_delivery_days, fastest_delivery, slowest_delivery
FROM g JOIN customers c ON c.customer_id = g.customer_id
