WITH j AS (
  SELECT o.item_id, l.units_produced, l.units_scrapped
  FROM production_logs l JOIN production_orders o ON o.production_order_id = l.production_order_id
), s AS (
  SELECT i.item_id, i.item_name, i.item_category,
         sum(j.units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(j.units_scrapped)::DECIMAL(24,3) AS total_units_scrapped
  FROM j JOIN inventory_items i ON i.item_id = j.item_id
  GROUP BY i.item_id, i.item_name, i.item_category
)
SELECT item_id, item_name, item_category, total_units_produced, total_units_scrapped,
       (CASE WHEN ((total_units_produced + total_units_scrapped) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_units_scrapped) * 1000)::HUGEINT) * sign(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT) * ((20000 * abs(((total_units_scrapped) * 1000)::HUGEINT) + abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT)) // (2 * abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS scrap_rate_percentage,
       CASE WHEN total_units_scrapped = 0 THEN 'No Scrap'
            WHEN total_units_produced + total_units_scrapped <> 0
                 AND total_units_scrapped * 100 < 5 * (total_units_produced + total_units_scrapped) THEN 'Within Tolerance'
            WHEN total_units_produced + total_units_scrapped <> 0
                 AND total_units_scrapped * 100 < 15 * (total_units_produced + total_units_scrapped) THEN 'Elevated'
            ELSE 'Critical' END AS scrap_risk_category
FROM s
