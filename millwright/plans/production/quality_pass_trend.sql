WITH m AS (
  SELECT date_trunc('month', inspection_ts)::DATE AS inspection_month, count(*) AS total_inspections,
         sum(CASE WHEN result = 'Pass' THEN 1 ELSE 0 END)::BIGINT AS passed_inspections
  FROM quality_inspections GROUP BY 1
), r AS (
  SELECT *, (CASE WHEN (total_inspections) = 0 THEN NULL ELSE (((20000 * (passed_inspections) + (total_inspections)) // (2 * (total_inspections)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS pass_rate_percentage FROM m
)
SELECT *, lag(pass_rate_percentage) OVER (ORDER BY inspection_month) AS prior_month_pass_rate FROM r
