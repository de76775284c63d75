WITH m AS (
  SELECT machine_id, sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(downtime_minutes)::BIGINT AS total_downtime_minutes, count(*) AS total_log_entries
  FROM production_logs GROUP BY machine_id
)
SELECT *, (rank() OVER (ORDER BY total_units_produced DESC NULLS LAST))::INTEGER AS output_rank FROM m
