WITH c AS (
  SELECT item_category, count(*) AS total_items, sum(quantity_on_hand)::DECIMAL(24,3) AS total_units,
         sum(quantity_on_hand * unit_cost) AS v
  FROM inventory_items GROUP BY item_category
)
SELECT item_category, total_items, total_units, round(v, 2)::DECIMAL(38,2) AS inventory_value,
       (rank() OVER (ORDER BY v DESC NULLS LAST))::INTEGER AS value_rank
FROM c
