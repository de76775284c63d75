WITH m AS (
  SELECT i.item_category, date_trunc('month', o.scheduled_start_date)::DATE AS consumption_month,
         sum(o.actual_quantity)::DECIMAL(24,3) AS total_consumed_quantity
  FROM production_orders o JOIN inventory_items i ON i.item_id = o.item_id GROUP BY 1, 2
)
SELECT item_category, consumption_month, total_consumed_quantity,
       lag(total_consumed_quantity) OVER (PARTITION BY item_category ORDER BY consumption_month) AS prior_month_consumption,
       (total_consumed_quantity - lag(total_consumed_quantity) OVER (PARTITION BY item_category ORDER BY consumption_month))::DECIMAL(24,3) AS mom_change
FROM m
