SELECT item_id, item_code, item_name, item_category, quantity_on_hand, warehouse_location
FROM inventory_items i
WHERE NOT EXISTS (SELECT 1 FROM purchase_order_lines l WHERE l.item_id = i.item_id)
