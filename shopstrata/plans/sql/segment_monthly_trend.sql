SELECT *,
       coalesce(total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY month_start), 0), 0) AS share_of_month
FROM (
    SELECT customer_segment, month_start, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS total_orders,
           count(DISTINCT customer_id) AS active_customers, avg(order_value)::DOUBLE AS avg_order_value
    FROM valid_orders LEFT JOIN segmented_customers USING (customer_id)
    GROUP BY customer_segment, month_start
)
