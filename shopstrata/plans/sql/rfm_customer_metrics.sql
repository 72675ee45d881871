SELECT customer_id, reference_time, recency, frequency, monetary FROM customer_metrics
