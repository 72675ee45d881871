SELECT customer_id, count(*) AS order_count, sum(order_value)::DECIMAL(20, 2) AS total_spend,
       min(transaction_date) AS first_order, max(transaction_date) AS last_order
FROM (SELECT DISTINCT * FROM raw_transactions WHERE customer_id IS NOT NULL) ANTI JOIN dim_customers USING (customer_id)
GROUP BY customer_id
