WITH o AS (SELECT customer_id, sum(actual_quantity)::DECIMAL(24,3) AS total_demand FROM production_orders GROUP BY customer_id),
j AS (SELECT o.customer_id, c.customer_name, o.total_demand FROM o JOIN customers c ON c.customer_id = o.customer_id)
SELECT *, (ntile(4) OVER (ORDER BY total_demand DESC NULLS LAST, customer_id))::INTEGER AS demand_quartile FROM j
