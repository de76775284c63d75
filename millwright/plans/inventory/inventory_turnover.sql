WITH r AS (SELECT item_id, sum(quantity_received)::DECIMAL(24,3) AS total_quantity_received FROM purchase_order_lines GROUP BY item_id)
SELECT i.item_id, i.item_code, i.item_name, i.item_category, i.quantity_on_hand, r.total_quantity_received,
       (CASE WHEN i.quantity_on_hand = 0 OR i.quantity_on_hand IS NULL THEN NULL ELSE
          (sign((coalesce(r.total_quantity_received, 0) * 1000)::HUGEINT) * sign((i.quantity_on_hand * 1000)::HUGEINT)
           * ((200 * abs((coalesce(r.total_quantity_received, 0) * 1000)::HUGEINT) + abs((i.quantity_on_hand * 1000)::HUGEINT))
              // (2 * abs((i.quantity_on_hand * 1000)::HUGEINT))))::DECIMAL(38,0) * 0.01 END)::DECIMAL(18,2) AS inventory_turnover_ratio
FROM inventory_items i LEFT JOIN r ON r.item_id = i.item_id
