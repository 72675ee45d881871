SELECT customer_id, category, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS purchase_count,
       rank() OVER (PARTITION BY customer_id ORDER BY sum(order_value) DESC)::INT AS rev_rank,
       coalesce(total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY customer_id), 0), 0) AS spend_share
FROM valid_orders
WHERE category IS NOT NULL
GROUP BY customer_id, category
QUALIFY rev_rank <= 3
