WITH o AS (
  SELECT supplier_id, count(*) AS total_purchase_orders, sum(total_amount)::DECIMAL(26,2) AS total_spend
  FROM purchase_orders GROUP BY supplier_id
)
SELECT o.supplier_id, s.supplier_name, total_purchase_orders, total_spend,
       (dense_rank() OVER (ORDER BY total_spend DESC NULLS LAST))::INTEGER AS spend_rank
FROM o JOIN suppliers s ON s.supplier_id = o.supplier_id
