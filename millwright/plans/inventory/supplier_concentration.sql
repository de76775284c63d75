WITH t AS (
  SELECT s.supplier_id, s.supplier_name, count(*) AS n_items, sum(i.quantity_on_hand)::DECIMAL(24,3) AS total_units,
         sum(i.quantity_on_hand * i.unit_cost) AS v
  FROM inventory_items i JOIN suppliers s ON s.supplier_id = i.primary_supplier_id
  GROUP BY s.supplier_id, s.supplier_name
)
SELECT supplier_id, supplier_name, n_items AS number_of_items, total_units, round(v, 2)::DECIMAL(38,2) AS inventory_value,
       (dense_rank() OVER (ORDER BY n_items DESC))::INTEGER AS supplier_concentration_rank
FROM t
