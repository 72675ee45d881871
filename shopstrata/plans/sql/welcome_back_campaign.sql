WITH offers AS (
    SELECT customer_id, category AS offer_category
    FROM valid_orders
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(order_value) DESC, category) = 1
)
SELECT customer_id, name, email, country, recency AS recency_days, monetary AS historical_lifetime_spend, offer_category
FROM segmented_customers LEFT JOIN offers USING (customer_id)
WHERE customer_segment = 'At Risk Customers' AND monetary >= 150
