SELECT customer_id, name, email, country, s.recency AS recency_days, s.frequency AS frequency_orders,
       s.monetary AS historical_lifetime_spend, rfm_cell
FROM segmented_customers s JOIN rfm_quantile_scores USING (customer_id)
WHERE customer_segment = 'At Risk Customers' AND s.monetary >= 150
ORDER BY s.monetary DESC, s.recency, customer_id
LIMIT 50
