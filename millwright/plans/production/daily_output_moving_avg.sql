WITH d AS (
  SELECT log_date, sum(units_produced)::DECIMAL(24,3) AS daily_units_produced,
         sum(units_scrapped)::DECIMAL(24,3) AS daily_units_scrapped
  FROM production_logs GROUP BY log_date
)
SELECT log_date, daily_units_produced, daily_units_scrapped,
       avg(daily_units_produced) OVER (ORDER BY log_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DOUBLE
         AS seven_day_moving_avg_output
FROM d ORDER BY log_date
