-- (2 * a + b) // (2 * b) is a / b rounded half up, in whole numbers.
WITH totals AS (
    SELECT customer_segment, count(*) AS n, sum(recency) AS day_sum, sum(frequency) AS order_sum,
           (sum(monetary) * 100)::HUGEINT AS cents
    FROM segmented_customers
    GROUP BY customer_segment
)
SELECT customer_segment, n AS total_customers,
       (((20000 * n + all_n) // (2 * all_n))::BIGINT * 0.01)::DECIMAL(5, 2) AS customer_percentage,
       (((20 * day_sum + n) // (2 * n))::BIGINT * 0.1)::DECIMAL(12, 1) AS avg_recency_days,
       (((20 * order_sum + n) // (2 * n))::BIGINT * 0.1)::DECIMAL(12, 1) AS avg_frequency_orders,
       (((2 * cents + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_spend_per_customer,
       (cents::BIGINT * 0.01)::DECIMAL(20, 2) AS total_segment_revenue,
       (((20000 * cents + all_cents) // nullif(2 * all_cents, 0))::BIGINT * 0.01)::DECIMAL(5, 2)
       AS revenue_contribution_pct
FROM (SELECT *, sum(n) OVER () AS all_n, sum(cents) OVER () AS all_cents FROM totals)
ORDER BY cents / n DESC, customer_segment
