SELECT rfm_cell, customer_segment, count(*) AS customers, sum(s.monetary)::DECIMAL(20, 2) AS total_spend,
       count(*) / sum(count(*)) OVER (PARTITION BY rfm_cell) AS share_of_cell
FROM segmented_customers s JOIN rfm_quantile_scores USING (customer_id)
GROUP BY rfm_cell, customer_segment
