WITH m AS (
  SELECT date_trunc('month', scheduled_start_date)::DATE AS production_month,
         sum(actual_quantity)::DECIMAL(24,3) AS total_actual_quantity
  FROM production_orders GROUP BY 1
), w AS (
  SELECT *,
         sum(total_actual_quantity) OVER (ORDER BY production_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(total_actual_quantity) OVER (ORDER BY production_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
         sum(total_actual_quantity) OVER (ORDER BY production_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS sp,
         count(total_actual_quantity) OVER (ORDER BY production_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS np
  FROM m
)
SELECT production_month, total_actual_quantity,
       (CASE WHEN (n3) = 0 THEN NULL ELSE (sign(((s3) * 1000)::HUGEINT) * ((2 * 100 * abs(((s3) * 1000)::HUGEINT) + 1000 * (n3)) // (2 * 1000 * (n3))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS three_month_rolling_avg,
       (total_actual_quantity - (CASE WHEN (np) = 0 THEN NULL ELSE (sign(((sp) * 1000)::HUGEINT) * ((2 * 100 * abs(((sp) * 1000)::HUGEINT) + 1000 * (np)) // (2 * 1000 * (np))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2))::DECIMAL(26,3) AS variance_vs_prior_three_month_avg
FROM w
