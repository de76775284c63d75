WITH m AS (
  SELECT customer_id, date_trunc('month', scheduled_start_date)::DATE AS demand_month, sum(actual_quantity)::DECIMAL(24,3) AS monthly_demand
  FROM production_orders GROUP BY 1, 2
)
SELECT *, lag(monthly_demand) OVER (PARTITION BY customer_id ORDER BY demand_month) AS previous_month_demand,
       lead(monthly_demand) OVER (PARTITION BY customer_id ORDER BY demand_month) AS next_month_demand
FROM m
