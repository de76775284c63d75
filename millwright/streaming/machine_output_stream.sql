SELECT machine_id, log_date, sum(units_produced)::DECIMAL(24,3) AS units_produced, sum(units_scrapped)::DECIMAL(24,3) AS units_scrapped,
       sum(downtime_minutes)::BIGINT AS downtime_minutes, count(*) AS log_entries
FROM production_logs GROUP BY machine_id, log_date
