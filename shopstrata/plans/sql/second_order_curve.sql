WITH histories AS (
    SELECT list_sort(list(epoch_us(transaction_date))) AS times FROM valid_orders GROUP BY customer_id
), durations AS (
    SELECT (coalesce(times[2], max(times[-1]) OVER ()) - times[1]) // 86400000000 AS duration, len(times) > 1 AS repeats
    FROM histories
), steps AS (
    SELECT duration::INT AS day_index, sum(count(*)) OVER (ORDER BY duration DESC)::BIGINT AS waiting_customers,
           count(*) FILTER (repeats) AS repeat_customers
    FROM durations
    GROUP BY duration
)
SELECT *, 1 - product(1 - repeat_customers / waiting_customers) OVER (ORDER BY day_index) AS share_repeated
FROM steps
WHERE repeat_customers > 0
