WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS purchase_month, sum(total_amount)::DECIMAL(26,2) AS monthly_spend
  FROM purchase_orders GROUP BY 1
)
SELECT purchase_month, monthly_spend, lag(monthly_spend) OVER (ORDER BY purchase_month) AS previous_month_spend,
       (monthly_spend - lag(monthly_spend) OVER (ORDER BY purchase_month))::DECIMAL(27,2) AS spend_difference
FROM m
