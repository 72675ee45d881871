SELECT customer_id, min(transaction_date) AS first_order, max(transaction_date) AS last_order,
       recency, frequency, monetary
FROM valid_orders JOIN buyer_metrics USING (customer_id)
GROUP BY ALL
