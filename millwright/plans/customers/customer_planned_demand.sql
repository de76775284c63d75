WITH m AS (
  SELECT o.customer_id, c.customer_name, date_trunc('month', o.scheduled_start_date)::DATE AS demand_month,
         sum(o.planned_quantity)::DECIMAL(24,3) AS total_demand_quantity
  FROM production_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, lag(total_demand_quantity) OVER (PARTITION BY customer_id ORDER BY demand_month) AS prior_month_demand,
       lead(total_demand_quantity) OVER (PARTITION BY customer_id ORDER BY demand_month) AS next_month_demand,
       (ntile(4) OVER (ORDER BY total_demand_quantity DESC NULLS LAST, customer_id, demand_month))::INTEGER AS demand_quartile
FROM m
