WITH openers AS (
    SELECT customer_id, category AS first_category, month_start AS first_month
    FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) = 1
)
SELECT first_category, date_diff('month', first_month, month_start)::INT AS month_index,
       count(*) AS eligible_customers, count(ordered) AS active_customers, count(ordered) / count(*) AS retention_rate
FROM openers
JOIN order_months ON month_start >= first_month
LEFT JOIN (SELECT DISTINCT customer_id, month_start, true AS ordered FROM valid_orders) USING (customer_id, month_start)
GROUP BY first_category, month_index
