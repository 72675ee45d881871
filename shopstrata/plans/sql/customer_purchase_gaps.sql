SELECT customer_id, count(*) AS gaps, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap) AS max_gap_days, recency
FROM (
    SELECT customer_id, (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER history)) / 86400000000 AS gap
    FROM valid_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date)
)
JOIN buyer_metrics USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY customer_id, recency
