-- The three metrics of every known customer. Without orders, recency runs from the signup.
SELECT c.*,
       floor((epoch_us(reference_time) - epoch_us(coalesce(last_order, signup_date))) / 86400000000)::INT AS recency,
       coalesce(order_count, 0) AS frequency,
       coalesce(spend, 0)::DECIMAL(20, 2) AS monetary
FROM (
    SELECT *, (SELECT max(transaction_date) + INTERVAL 1 DAY FROM valid_orders) AS reference_time FROM dim_customers
) c
LEFT JOIN (
    SELECT customer_id, max(transaction_date) AS last_order, count(*) AS order_count, sum(order_value) AS spend
    FROM valid_orders
    GROUP BY customer_id
) USING (customer_id)
