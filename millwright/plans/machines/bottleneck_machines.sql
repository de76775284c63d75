WITH l AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes, count(DISTINCT production_order_id) AS orders_served
  FROM production_logs GROUP BY machine_id
), q AS (
  SELECT m.machine_id, m.machine_code, m.machine_name, l.total_units_produced, l.total_downtime_minutes, l.orders_served,
         ntile(4) OVER (ORDER BY l.total_downtime_minutes DESC NULLS LAST, m.machine_id) AS qd,
         ntile(4) OVER (ORDER BY l.orders_served DESC, m.machine_id) AS qo
  FROM l JOIN machines m ON m.machine_id = l.machine_id
)
SELECT machine_id, machine_code, machine_name, total_units_produced, total_downtime_minutes, orders_served,
       CASE WHEN qd = 1 AND qo = 1 THEN 'Critical Bottleneck' WHEN qd = 1 OR qo = 1 THEN 'Potential Bottleneck'
            ELSE 'Normal' END AS bottleneck_flag
FROM q
