WITH c AS (
  SELECT machine_id, count(*) AS maintenance_jobs, sum(cost)::DECIMAL(22,2) AS total_maintenance_cost,
         avg(cost)::DOUBLE AS average_maintenance_cost
  FROM maintenance_logs GROUP BY machine_id
)
SELECT *, (rank() OVER (ORDER BY total_maintenance_cost DESC NULLS LAST))::INTEGER AS cost_rank FROM c
