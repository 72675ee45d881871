SELECT customer_id, name, email, signup_date, country, s.recency AS recency_days, s.frequency::INT AS frequency_orders,
       s.monetary::DECIMAL(12, 2) AS monetary_spend, r_score, f_score, m_score, rfm_cell, rfm_score,
       (SELECT count(*) FROM segment_centres c WHERE c.customer_segment < s.customer_segment)::INT AS kmeans_cluster,
       customer_segment
FROM segmented_customers s JOIN rfm_quantile_scores USING (customer_id)
WHERE length(customer_id) <= 10 AND length(name) <= 100 AND length(email) <= 100 AND length(country) <= 50
  AND signup_date IS NOT NULL AND s.monetary <= 9999999999.99
