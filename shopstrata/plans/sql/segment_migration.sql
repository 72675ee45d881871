SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from
FROM (
    SELECT max(customer_segment) FILTER (kind = 'before') AS from_segment,
           max(customer_segment) FILTER (kind = 'now') AS to_segment
    FROM past_segments
    WHERE kind <> 'month'
    GROUP BY customer_id
)
GROUP BY from_segment, to_segment
