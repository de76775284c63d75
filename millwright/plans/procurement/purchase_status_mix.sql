WITH c AS (SELECT status, count(*) AS purchase_order_count FROM purchase_orders GROUP BY status),
t AS (SELECT sum(purchase_order_count) AS total FROM c)
SELECT status, purchase_order_count, (CASE WHEN (t.total) = 0 THEN NULL ELSE (((20000 * (purchase_order_count) + (t.total)) // (2 * (t.total)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS percentage_of_orders FROM c, t
