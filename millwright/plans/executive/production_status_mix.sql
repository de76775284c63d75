WITH c AS (SELECT status, count(*) AS order_count FROM production_orders GROUP BY status),
     t AS (SELECT sum(order_count) AS total FROM c)
SELECT status, order_count, (CASE WHEN (t.total) = 0 THEN NULL ELSE (((20000 * (order_count) + (t.total)) // (2 * (t.total)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS percentage_of_total_orders
FROM c, t ORDER BY order_count DESC
