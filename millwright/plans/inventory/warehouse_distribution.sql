SELECT warehouse_location, count(*) AS number_of_items, sum(quantity_on_hand)::DECIMAL(24,3) AS total_units_stored,
       (CASE WHEN (count(unit_cost)) = 0 THEN NULL ELSE (sign(((sum(unit_cost)) * 1000)::HUGEINT) * ((2 * 100 * abs(((sum(unit_cost)) * 1000)::HUGEINT) + 1000 * (count(unit_cost))) // (2 * 1000 * (count(unit_cost)))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS average_unit_cost,
       round(sum(quantity_on_hand * unit_cost), 2)::DECIMAL(38,2) AS warehouse_inventory_value
FROM inventory_items GROUP BY warehouse_location
