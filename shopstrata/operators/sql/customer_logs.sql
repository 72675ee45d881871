-- The logarithms of the metrics, with their population deviations.
SELECT *,
       ln(1 + recency) AS log_r, ln(1 + frequency) AS log_f, ln(1 + monetary) AS log_m,
       coalesce(nullif(stddev_pop(ln(1 + recency)) OVER (), 0), 1) AS std_r,
       coalesce(nullif(stddev_pop(ln(1 + frequency)) OVER (), 0), 1) AS std_f,
       coalesce(nullif(stddev_pop(ln(1 + monetary)) OVER (), 0), 1) AS std_m
FROM scorable_customers
