WITH l AS (
  SELECT purchase_order_line_id, coalesce(quantity_ordered, 0)::DOUBLE AS o, coalesce(quantity_received, 0)::DOUBLE AS r,
         coalesce(unit_price, 0)::DOUBLE AS p
  FROM purchase_order_lines
), x AS (
  SELECT purchase_order_line_id, (round_even((o * p) * 100.0, 0) / 100.0) AS line_total,
         CASE WHEN o > 0 THEN (round_even((r / o) * 10000.0, 0) / 10000.0) ELSE 0.0 END AS received_rate
  FROM l
)
SELECT *, (received_rate >= 0.999)::INTEGER AS fully_received FROM x
