SELECT maintenance_log_id,
       coalesce((round_even((date_diff('microsecond', start_time, end_time) / 3600000000.0) * 1000.0, 0) / 1000.0), 0.0) AS maintenance_duration_hours,
       CASE WHEN maintenance_type IN ('Corrective', 'Emergency') THEN 1 ELSE 0 END AS is_unplanned
FROM maintenance_logs
