SELECT customer_id, recency, frequency, monetary, (
    SELECT min({'distance': pow((ln(1 + recency) - ln(1 + centre_recency)) / std[1], 2)
                          + pow((ln(1 + frequency) - ln(1 + centre_frequency)) / std[2], 2)
                          + pow((ln(1 + abs(monetary)) - ln(1 + centre_monetary)) / std[3], 2),
                'segment': s.customer_segment}).segment
    FROM segment_centres s
    WHERE monetary >= 0 AND std IS NOT NULL
) AS customer_segment
FROM (SELECT *, (SELECT any_value([std_r, std_f, std_m]) FROM customer_logs) AS std FROM rfm_incremental_refresh)
