WITH o AS (
  SELECT purchase_order_id, sum(quantity_ordered)::DECIMAL(24,3) AS total_ordered, sum(quantity_received)::DECIMAL(24,3) AS total_received
  FROM purchase_order_lines GROUP BY purchase_order_id
), p AS (SELECT *, (CASE WHEN ((total_ordered) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_received) * 1000)::HUGEINT) * sign(((total_ordered) * 1000)::HUGEINT) * ((20000 * abs(((total_received) * 1000)::HUGEINT) + abs(((total_ordered) * 1000)::HUGEINT)) // (2 * abs(((total_ordered) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS fulfillment_percentage FROM o)
SELECT *, CASE WHEN total_received = total_ordered THEN 'Complete' WHEN fulfillment_percentage >= 90 THEN 'Nearly Complete'
               WHEN fulfillment_percentage >= 50 THEN 'Partial' ELSE 'Low Fulfillment' END AS fulfillment_status
FROM p
