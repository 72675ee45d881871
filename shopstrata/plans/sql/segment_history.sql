WITH marked AS (
    SELECT *, lag(moment) OVER history + INTERVAL 1 MONTH = moment
              AND lag(customer_segment) OVER history = customer_segment AS continues
    FROM past_segments
    WHERE kind = 'month'
    WINDOW history AS (PARTITION BY customer_id ORDER BY moment)
), runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY moment) AS run FROM marked
)
SELECT customer_id, min(moment)::DATE AS valid_from,
       CASE WHEN max(moment) <= (SELECT max(month_start) FROM order_months)
            THEN (max(moment) + INTERVAL 1 MONTH)::DATE END AS valid_to,
       customer_segment
FROM runs
GROUP BY customer_id, run, customer_segment
