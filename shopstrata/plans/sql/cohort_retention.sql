SELECT *, ((20000 * active_customers + total_signup_size) // (2 * total_signup_size) * 0.01)::DECIMAL(5, 2)
          AS retention_rate_pct
FROM (
    SELECT strftime(cohort_month, '%Y-%m') AS cohort, total_signup_size,
           date_diff('month', cohort_month, month_start)::INT AS month_index,
           count(DISTINCT customer_id) AS active_customers
    FROM cohort_members JOIN valid_orders USING (customer_id)
    GROUP BY ALL
)
WHERE month_index >= 0
ORDER BY cohort, month_index
