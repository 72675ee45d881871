SELECT order_day, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS total_orders,
       count(DISTINCT customer_id) AS active_customers, avg(order_value)::DOUBLE AS avg_order_value
FROM valid_orders
GROUP BY order_day
