WITH i AS (SELECT item_id, coalesce(quantity_on_hand, 0) AS q, coalesce(reorder_level, 0) AS r, unit_cost FROM inventory_items)
SELECT item_id,
       CASE WHEN r <= 0 THEN 'Adequate' WHEN q <= 0 THEN 'OutOfStock' WHEN q < r THEN 'Shortage'
            WHEN q * 2 <= r * 3 THEN 'Low' WHEN q <= r * 4 THEN 'Adequate' ELSE 'Overstock' END AS inventory_status,
       (round_even((q::DOUBLE * unit_cost::DOUBLE) * 100.0, 0) / 100.0) AS inventory_value
FROM i
