WITH l AS (
  SELECT date_trunc('month', log_date)::DATE AS production_month,
         sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(units_scrapped)::DECIMAL(24,3) AS total_units_scrapped
  FROM production_logs GROUP BY 1
), r AS (
  SELECT date_trunc('month', inspection_ts)::DATE AS production_month, count(*) AS n
  FROM quality_inspections WHERE result = 'ReworkRequired' GROUP BY 1
)
SELECT l.production_month, total_units_produced, total_units_scrapped,
       (CASE WHEN ((total_units_produced + total_units_scrapped) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_units_scrapped) * 1000)::HUGEINT) * sign(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT) * ((20000 * abs(((total_units_scrapped) * 1000)::HUGEINT) + abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT)) // (2 * abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS scrap_rate_percentage,
       coalesce(r.n, 0)::BIGINT AS rework_count
FROM l LEFT JOIN r ON r.production_month = l.production_month
