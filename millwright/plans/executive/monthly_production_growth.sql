WITH m AS (
  SELECT date_trunc('month', scheduled_start_date)::DATE AS production_month,
         sum(planned_quantity)::DECIMAL(24,3) AS total_planned_quantity,
         sum(actual_quantity)::DECIMAL(24,3) AS total_actual_quantity
  FROM production_orders GROUP BY 1
), l AS (
  SELECT *, lag(total_actual_quantity) OVER (ORDER BY production_month) AS prior_month_actual_quantity FROM m
)
SELECT production_month, total_planned_quantity, total_actual_quantity, prior_month_actual_quantity,
       (CASE WHEN ((prior_month_actual_quantity) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_actual_quantity - prior_month_actual_quantity) * 1000)::HUGEINT) * sign(((prior_month_actual_quantity) * 1000)::HUGEINT) * ((20000 * abs(((total_actual_quantity - prior_month_actual_quantity) * 1000)::HUGEINT) + abs(((prior_month_actual_quantity) * 1000)::HUGEINT)) // (2 * abs(((prior_month_actual_quantity) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS mom_growth_percentage
FROM l ORDER BY production_month
