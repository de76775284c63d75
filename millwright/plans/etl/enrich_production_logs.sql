WITH l AS (
  SELECT production_log_id,
         (round_even((date_diff('microsecond', shift_start_time, shift_end_time) / 3600000000.0) * 1000.0, 0) / 1000.0) AS production_duration_hours,
         coalesce(downtime_minutes, 0)::DOUBLE AS d, coalesce(units_produced, 0)::DOUBLE AS p, coalesce(units_scrapped, 0)::DOUBLE AS s
  FROM production_logs
)
SELECT production_log_id, production_duration_hours, (d > 30)::INTEGER AS downtime_flag,
       CASE WHEN production_duration_hours * 60.0 > 0
            THEN (round_even((greatest(production_duration_hours * 60.0 - d, 0.0) / (production_duration_hours * 60.0)) * 10000.0, 0) / 10000.0) ELSE 0.0 END
         AS machine_utilization_rate,
       CASE WHEN p + s > 0 THEN (round_even((s / (p + s)) * 10000.0, 0) / 10000.0) ELSE 0.0 END AS scrap_rate
FROM l
