WITH d AS (SELECT priority, date_diff('day', scheduled_start_date, scheduled_end_date) AS days FROM production_orders)
SELECT priority, count(*) AS order_count,
       (CASE WHEN count(days) > 0 THEN sum(days) // count(days) END)::BIGINT AS avg_planned_cycle_time_days,
       min(days)::INTEGER AS min_planned_cycle_time_days, max(days)::INTEGER AS max_planned_cycle_time_days
FROM d GROUP BY priority
ORDER BY CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END
