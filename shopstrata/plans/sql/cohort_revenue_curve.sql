WITH spend AS (
    SELECT cohort_month, month_start, sum(order_value) AS amount
    FROM cohort_members JOIN valid_orders USING (customer_id)
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(month_start) FROM valid_orders), INTERVAL 1 MONTH))::DATE
              AS month_start
    FROM (SELECT DISTINCT cohort_month, total_signup_size FROM cohort_members)
)
SELECT strftime(cohort_month, '%Y-%m') AS cohort, date_diff('month', cohort_month, month_start)::INT AS month_index,
       total_signup_size, coalesce(amount, 0)::DECIMAL(20, 2) AS month_spend,
       sum(coalesce(amount, 0)) OVER (PARTITION BY cohort_month ORDER BY month_start)::DECIMAL(20, 2)
       AS cumulative_spend,
       cumulative_spend::DOUBLE / total_signup_size AS cumulative_per_customer
FROM grid LEFT JOIN spend USING (cohort_month, month_start)
