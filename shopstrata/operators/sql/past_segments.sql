-- Each customer's segment at each past moment, scaled by that moment's customers.
SELECT kind, moment, customer_id, (
    SELECT min({'distance': pow((ln(1 + recency) - ln(1 + centre_recency)) / std_r, 2)
                          + pow((ln(1 + frequency) - ln(1 + centre_frequency)) / std_f, 2)
                          + pow((ln(1 + monetary) - ln(1 + centre_monetary)) / std_m, 2),
                'segment': s.customer_segment}).segment
    FROM segment_centres s
) AS customer_segment
FROM (
    SELECT *,
           coalesce(nullif(stddev_pop(ln(1 + recency)) OVER same_time, 0), 1) AS std_r,
           coalesce(nullif(stddev_pop(ln(1 + frequency)) OVER same_time, 0), 1) AS std_f,
           coalesce(nullif(stddev_pop(ln(1 + monetary)) OVER same_time, 0), 1) AS std_m
    FROM past_metrics
    WINDOW same_time AS (PARTITION BY kind, moment)
)
