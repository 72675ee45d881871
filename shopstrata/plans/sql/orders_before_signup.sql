SELECT customer_id, signup_date, count(*) AS early_orders, sum(order_value)::DECIMAL(20, 2) AS early_spend,
       count(*) FILTER (month_start < date_trunc('month', signup_date)) AS earlier_month_orders,
       ((epoch_us(signup_date) - epoch_us(min(transaction_date))) // 86400000000)::INT AS max_days_early
FROM valid_orders JOIN dim_customers USING (customer_id)
WHERE transaction_date < signup_date
GROUP BY customer_id, signup_date
