WITH active AS (
    SELECT customer_id, month_start, sum(order_value) AS spend,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM valid_orders
    GROUP BY customer_id, month_start
), active_before AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active
), kinds AS (
    SELECT month_start, spend,
           CASE WHEN spend IS NULL THEN 'lapsed' WHEN is_first THEN 'new' WHEN was_active THEN 'retained'
                ELSE 'returned' END AS kind
    FROM active FULL JOIN active_before USING (customer_id, month_start)
)
SELECT month_start,
       count(*) FILTER (kind = 'new') AS new_customers,
       count(*) FILTER (kind = 'retained') AS retained_customers,
       count(*) FILTER (kind = 'returned') AS returned_customers,
       count(*) FILTER (kind = 'lapsed') AS lapsed_customers,
       coalesce(sum(spend) FILTER (kind = 'new'), 0)::DECIMAL(20, 2) AS new_spend,
       coalesce(sum(spend) FILTER (kind = 'retained'), 0)::DECIMAL(20, 2) AS retained_spend,
       coalesce(sum(spend) FILTER (kind = 'returned'), 0)::DECIMAL(20, 2) AS returned_spend
FROM order_months LEFT JOIN kinds USING (month_start)
GROUP BY month_start
