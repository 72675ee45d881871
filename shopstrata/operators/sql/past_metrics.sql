-- The scorable customers as they stood at each past moment.
SELECT kind, moment, c.customer_id,
       floor((epoch_us(moment) - epoch_us(coalesce(max(transaction_date), signup_date))) / 86400000000)::INT AS recency,
       count(transaction_id) AS frequency,
       coalesce(sum(order_value), 0) AS monetary
FROM (
    SELECT customer_id, signup_date, unnest((SELECT list(p) FROM past_moments p), recursive := true)
    FROM dim_customers
) c
LEFT JOIN valid_orders o ON o.customer_id = c.customer_id AND transaction_date < moment
GROUP BY kind, moment, c.customer_id, signup_date
HAVING recency >= 0 AND monetary >= 0
