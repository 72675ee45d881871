SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       count(*) AS accounts, first(customer_id ORDER BY signup_date NULLS LAST, customer_id) AS first_customer_id,
       sum(frequency)::BIGINT AS total_orders, sum(monetary)::DECIMAL(20, 2) AS total_spend
FROM customer_metrics
GROUP BY email_key
HAVING email_key <> '' AND count(*) > 1
