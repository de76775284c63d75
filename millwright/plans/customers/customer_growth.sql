WITH m AS (SELECT date_trunc('month', created_at)::DATE AS created_month, count(*) AS new_customers FROM customers GROUP BY 1)
SELECT *, (sum(new_customers) OVER (ORDER BY created_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS cumulative_customers
FROM m
