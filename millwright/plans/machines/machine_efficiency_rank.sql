WITH m AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced, sum(downtime_minutes)::BIGINT AS total_downtime_minutes
  FROM production_logs GROUP BY machine_id
)
SELECT *, (CASE WHEN (total_downtime_minutes + 1) = 0 THEN NULL ELSE (sign(((total_units_produced) * 1000)::HUGEINT) * ((2 * 100 * abs(((total_units_produced) * 1000)::HUGEINT) + 1000 * (total_downtime_minutes + 1)) // (2 * 1000 * (total_downtime_minutes + 1))))::DECIMAL(38,0) / 100::DECIMAL(38,2) END)::DECIMAL(18,2) AS efficiency_score,
       (rank() OVER (ORDER BY total_units_produced::DOUBLE / nullif(total_downtime_minutes + 1, 0) DESC NULLS LAST))::INTEGER AS efficiency_rank
FROM m
