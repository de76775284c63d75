SELECT date_trunc('month', order_date)::DATE AS purchase_month, count(*) AS purchase_order_count,
       sum(total_amount)::DECIMAL(26,2) AS total_spend, avg(total_amount)::DOUBLE AS average_order_value
FROM purchase_orders GROUP BY 1
