WITH since AS (
    SELECT customer_segment, count(transaction_id) AS orders, coalesce(sum(order_value), 0) AS spend
    FROM past_segments s LEFT JOIN valid_orders o ON o.customer_id = s.customer_id AND transaction_date >= moment
    WHERE kind = 'before'
    GROUP BY s.customer_id, customer_segment
)
SELECT customer_segment, count(*) AS customers, count(*) FILTER (orders > 0) AS active_customers,
       sum(orders)::BIGINT AS total_orders, sum(spend)::DECIMAL(20, 2) AS total_spend,
       active_customers / customers AS active_share, total_spend::DOUBLE / customers AS spend_per_customer
FROM since
GROUP BY customer_segment
