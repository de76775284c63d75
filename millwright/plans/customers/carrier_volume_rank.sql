WITH c AS (
  SELECT carrier, count(*) AS total_shipments, sum(shipped_quantity)::DECIMAL(24,3) AS total_quantity,
         avg(shipped_quantity)::DOUBLE AS average_shipment_quantity
  FROM shipments GROUP BY carrier
)
SELECT *, (dense_rank() OVER (ORDER BY total_quantity DESC NULLS LAST))::INTEGER AS carrier_rank FROM c
