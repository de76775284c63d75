WITH t AS (
  SELECT item_id, item_code, item_name, item_category, quantity_on_hand, unit_cost, quantity_on_hand * unit_cost AS v
  FROM inventory_items ORDER BY v DESC NULLS LAST, item_id LIMIT 20
)
SELECT item_id, item_code, item_name, item_category, quantity_on_hand, unit_cost,
       round(v, 2)::DECIMAL(30,2) AS total_inventory_value,
       (rank() OVER (ORDER BY v DESC NULLS LAST))::INTEGER AS inventory_value_rank
FROM t
