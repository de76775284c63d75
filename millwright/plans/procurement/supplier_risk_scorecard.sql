WITH o AS (
  SELECT supplier_id, sum(total_amount) AS spend, count(*) AS n,
         sum(CASE WHEN status IN ('Pending', 'Approved', 'Shipped', 'PartiallyReceived') AND expected_delivery_date < DATE '2026-01-01' THEN 1 ELSE 0 END) AS delayed
  FROM purchase_orders GROUP BY supplier_id
), j AS (
  SELECT s.supplier_id, s.supplier_name, s.quality_rating, coalesce(o.spend, 0)::DECIMAL(26,2) AS total_spend,
         coalesce(o.n, 0)::BIGINT AS total_orders, coalesce(o.delayed, 0)::BIGINT AS delayed_orders
  FROM suppliers s LEFT JOIN o ON o.supplier_id = s.supplier_id WHERE s.is_active = 1
)
SELECT *, CASE WHEN quality_rating < 3 OR delayed_orders > 5 THEN 'High Risk'
               WHEN quality_rating < 4 OR delayed_orders BETWEEN 1 AND 5 THEN 'Moderate Risk'
               ELSE 'Low Risk' END AS supplier_risk_tier
FROM j
