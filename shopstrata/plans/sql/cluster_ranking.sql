WITH profiles AS (
    SELECT customer_segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
           avg(monetary)::DOUBLE AS mean_monetary,
           (ln(1 + avg(frequency)) - (SELECT avg(log_f) FROM customer_logs)) / any_value(std_f)
           + (ln(1 + avg(monetary)) - (SELECT avg(log_m) FROM customer_logs)) / any_value(std_m)
           - (ln(1 + avg(recency)) - (SELECT avg(log_r) FROM customer_logs)) / any_value(std_r) AS cluster_score
    FROM segmented_customers
    GROUP BY customer_segment
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY cluster_score, customer_segment)::INT AS score_rank FROM profiles
)
SELECT *, CASE WHEN count(*) OVER () = 4
               THEN ['Lost Customers', 'At Risk Customers', 'Loyalists', 'Champions'][score_rank] END AS ranked_label
FROM ranked
