WITH sorted_out AS (
    SELECT order_value,
           CASE WHEN row_number() OVER (PARTITION BY transaction_id) > 1 THEN 'repeat'
                WHEN customer_id IS NULL OR transaction_date IS NULL OR order_value IS NULL THEN 'incomplete'
                WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers) THEN 'unknown_customer'
                WHEN monetary < 0 THEN 'negative_customer'
                ELSE 'segmented' END AS bucket
    FROM raw_transactions LEFT JOIN buyer_metrics USING (customer_id)
)
SELECT b.bucket, count(s.bucket) AS row_count, coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS amount
FROM (SELECT unnest(['repeat', 'incomplete', 'unknown_customer', 'negative_customer', 'segmented']) AS bucket) b
LEFT JOIN sorted_out s ON s.bucket = b.bucket
GROUP BY b.bucket
