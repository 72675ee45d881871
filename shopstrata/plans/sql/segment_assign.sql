SELECT customer_id, recency, frequency, monetary, customer_segment, centres[1].distance AS distance,
       centres[2].segment AS runner_up_segment, centres[2].distance AS runner_up_distance
FROM segmented_customers
