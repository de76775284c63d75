WITH s AS (
  SELECT item_id, item_code, item_name, item_category, quantity_on_hand, reorder_level,
         (reorder_level - quantity_on_hand)::DECIMAL(15,3) AS quantity_shortage,
         CASE WHEN quantity_on_hand <= 0 THEN 'Critical' WHEN quantity_on_hand < reorder_level THEN 'Reorder Immediately'
              WHEN quantity_on_hand <= reorder_level * 1.2 THEN 'Monitor' ELSE 'Healthy' END AS inventory_status
  FROM inventory_items
)
SELECT *, (dense_rank() OVER (ORDER BY quantity_shortage DESC NULLS LAST))::INTEGER AS reorder_priority_rank FROM s
