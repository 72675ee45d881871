-- Every customer with all stored centres from nearest to farthest, and the nearest one's segment.
SELECT *, centres[1].segment AS customer_segment
FROM (
    SELECT *, (
        SELECT list_sort(list({
            'distance': sqrt(pow((log_r - ln(1 + centre_recency)) / std_r, 2)
                           + pow((log_f - ln(1 + centre_frequency)) / std_f, 2)
                           + pow((log_m - ln(1 + centre_monetary)) / std_m, 2)),
            'segment': customer_segment}))
        FROM segment_centres
    ) AS centres
    FROM customer_logs
)
