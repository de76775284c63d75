WITH s AS (
  SELECT shipment_id, any_value(production_order_id) AS o, any_value(shipment_date) AS d,
         greatest(coalesce(any_value(shipped_quantity), 0), 0)::DECIMAL(24,3) AS q
  FROM shipments WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY shipment_id),
l AS (
  SELECT production_log_id, any_value(production_order_id) AS o, any_value(log_date) AS d,
         greatest(coalesce(any_value(units_produced), 0), 0)::DECIMAL(24,3) AS q
  FROM production_logs GROUP BY production_log_id),
st AS (SELECT *, sum(q) OVER (PARTITION BY o ORDER BY d, shipment_id) AS b FROM s),
lt AS (SELECT *, sum(q) OVER (PARTITION BY o ORDER BY d, production_log_id) AS b FROM l),
taken AS (
  SELECT shipment_id, production_log_id, st.o, least(st.b, lt.b) - greatest(st.b - st.q, lt.b - lt.q) AS quantity
  FROM st JOIN lt ON st.o = lt.o AND st.b - st.q < lt.b AND lt.b - lt.q < st.b WHERE st.q > 0 AND lt.q > 0),
missing AS (
  SELECT s.shipment_id, NULL AS production_log_id, s.o, s.q - coalesce(t.q, 0) AS quantity
  FROM s LEFT JOIN (SELECT shipment_id, sum(quantity) AS q FROM taken GROUP BY ALL) t USING (shipment_id)
  WHERE s.q > coalesce(t.q, 0))
SELECT shipment_id, production_log_id, o AS production_order_id, quantity::DECIMAL(24,3) AS quantity
FROM (SELECT * FROM taken UNION ALL SELECT * FROM missing)
