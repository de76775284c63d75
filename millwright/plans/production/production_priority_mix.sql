WITH p AS (
  SELECT priority, count(*) AS total_orders, sum(actual_quantity)::DECIMAL(24,3) AS total_actual_quantity,
         avg(actual_quantity)::DOUBLE AS average_actual_quantity
  FROM production_orders GROUP BY priority
), t AS (SELECT sum(total_orders) AS total FROM p)
SELECT priority, total_orders, total_actual_quantity, average_actual_quantity,
       (CASE WHEN (t.total) = 0 THEN NULL ELSE (((20000 * (total_orders) + (t.total)) // (2 * (t.total)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS percentage_of_orders
FROM p, t
