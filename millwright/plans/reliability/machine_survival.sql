WITH repairs AS (
  SELECT DISTINCT maintenance_log_id, machine_id, machine_type, start_time
  FROM maintenance_logs JOIN machines USING (machine_id)
  WHERE maintenance_type IN ('Corrective', 'Emergency') AND start_time < TIMESTAMP '2026-01-01'),
runs AS (
  SELECT machine_type, lead(start_time) OVER (PARTITION BY machine_id ORDER BY start_time) AS ended,
         epoch_us(coalesce(ended, TIMESTAMP '2026-01-01') - start_time) // 86400000000 AS days_run
  FROM repairs),
ends AS (SELECT machine_type, days_run, count(*) AS repairs FROM runs WHERE ended IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT machine_type, e.days_run, any_value(e.repairs) AS repairs, count(*) AS runs_at_risk
  FROM ends e JOIN runs r USING (machine_type) WHERE r.days_run >= e.days_run GROUP BY ALL)
SELECT machine_type, days_run, runs_at_risk, repairs,
       product(1 - repairs / runs_at_risk) OVER (PARTITION BY machine_type ORDER BY days_run) AS survival_share
FROM risk
