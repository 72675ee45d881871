SELECT transaction_date::DATE AS order_day, category, sum(order_value)::DECIMAL(20, 2) AS total_spend,
       count(*) AS total_orders, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(items_count), 0)::BIGINT AS total_items
FROM merged_orders
GROUP BY ALL
