WITH m AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes, avg(units_produced)::DOUBLE AS average_units_produced
  FROM production_logs GROUP BY machine_id
)
SELECT *, (ntile(4) OVER (ORDER BY total_units_produced DESC NULLS LAST, machine_id))::INTEGER AS performance_quartile,
       (rank() OVER (ORDER BY total_units_produced DESC NULLS LAST))::INTEGER AS output_rank
FROM m
