SELECT customer_id, log_r AS log_recency, log_f AS log_frequency, log_m AS log_monetary,
       (log_r - avg(log_r) OVER ()) / std_r AS z_recency,
       (log_f - avg(log_f) OVER ()) / std_f AS z_frequency,
       (log_m - avg(log_m) OVER ()) / std_m AS z_monetary
FROM customer_logs
