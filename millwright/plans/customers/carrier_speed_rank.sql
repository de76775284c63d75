WITH s AS (
  SELECT carrier, date_diff('day', shipment_date, actual_arrival_date) AS d FROM shipments WHERE actual_arrival_date IS NOT NULL
), g AS (SELECT carrier, count(*) AS total_shipments, (sum(d) // count(d))::BIGINT AS t FROM s GROUP BY carrier)
SELECT carrier, total_shipments, t::DECIMAL(18,2) AS average_delivery_days,
       (dense_rank() OVER (ORDER BY t ASC NULLS LAST))::INTEGER AS carrier_performance_rank
FROM g
