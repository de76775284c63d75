SELECT production_order_id, production_order_number, status, priority, scheduled_start_date, scheduled_end_date,
       date_diff('day', scheduled_end_date, DATE '2026-01-01')::INTEGER AS days_past_due,
       CASE WHEN scheduled_end_date < DATE '2026-01-01' THEN 'At Risk' ELSE 'On Track' END AS schedule_risk_flag
FROM production_orders WHERE status IN ('Scheduled', 'InProgress', 'OnHold')
