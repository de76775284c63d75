WITH f AS (
  SELECT count(*) AS total_final_inspections,
         sum(CASE WHEN result = 'Pass' THEN 1 ELSE 0 END)::BIGINT AS passed_inspections
  FROM quality_inspections WHERE inspection_type = 'FinalInspection'
)
SELECT total_final_inspections, passed_inspections,
       (CASE WHEN (total_final_inspections) = 0 THEN NULL ELSE (((20000 * (passed_inspections) + (total_final_inspections)) // (2 * (total_final_inspections)))::DECIMAL(18,0) * 0.01) END)::DECIMAL(18,2) AS first_pass_yield_percentage
FROM f
