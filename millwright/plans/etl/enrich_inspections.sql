SELECT inspection_id, CASE WHEN result IN ('Fail', 'ReworkRequired') THEN 0 ELSE 1 END AS inspection_passed FROM quality_inspections
