SELECT production_log_id, production_order_id, log_date, units_produced,
       sum(units_produced) OVER (PARTITION BY production_order_id ORDER BY log_date, production_log_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(24,3) AS cumulative_units_produced
FROM production_logs
