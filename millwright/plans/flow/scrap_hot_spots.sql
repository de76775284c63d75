WITH logs AS (
  SELECT machine_id, shift, item_id, coalesce(units_produced, 0) AS p, coalesce(units_scrapped, 0) AS s
  FROM (SELECT DISTINCT * FROM production_logs)
  JOIN (SELECT DISTINCT production_order_id, item_id FROM production_orders) USING (production_order_id)
  JOIN operators USING (operator_id)),
bad AS (SELECT *, (p + s > 0 AND 20 * s >= p + s)::INT AS bad FROM logs),
groups AS (
  SELECT concat_ws('+', CASE WHEN grouping(machine_id) = 0 THEN 'machine_id' END,
                   CASE WHEN grouping(shift) = 0 THEN 'shift' END,
                   CASE WHEN grouping(item_id) = 0 THEN 'item_id' END) AS mix,
         machine_id, shift, item_id, count(*) AS logs, sum(bad)::BIGINT AS bad_logs, sum(bad) / count(*) AS p
  FROM bad GROUP BY CUBE (machine_id, shift, item_id))
SELECT mix, machine_id, shift, item_id, logs, bad_logs,
       (p + 4.5 / logs - 3 * sqrt(p * (1 - p) / logs + 2.25 / (logs * logs))) / (1 + 9 / logs) AS lower_bound
FROM groups WHERE mix <> '' AND lower_bound > (SELECT avg(bad) FROM bad)
