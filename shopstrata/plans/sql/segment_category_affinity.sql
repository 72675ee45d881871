SELECT customer_segment, category, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS purchase_count,
       rank() OVER (PARTITION BY customer_segment ORDER BY sum(order_value) DESC)::INT AS rev_rank
FROM valid_orders JOIN segmented_customers USING (customer_id)
GROUP BY customer_segment, category
QUALIFY rev_rank <= 3
ORDER BY customer_segment, rev_rank, category NULLS FIRST
