WITH every_day AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS today FROM valid_orders
)
SELECT today AS order_day,
       coalesce(sum(order_value) FILTER (o.order_day = today), 0)::DECIMAL(20, 2) AS day_spend,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS spend_30d, count(transaction_id) AS orders_30d,
       count(DISTINCT customer_id) AS active_customers_30d, coalesce(avg(order_value), 0)::DOUBLE AS avg_order_value_30d
FROM every_day LEFT JOIN valid_orders o ON o.order_day BETWEEN today - 29 AND today
GROUP BY today
