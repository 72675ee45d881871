SELECT order_day, customer_segment, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS total_orders
FROM valid_orders LEFT JOIN segmented_customers USING (customer_id)
GROUP BY ALL
