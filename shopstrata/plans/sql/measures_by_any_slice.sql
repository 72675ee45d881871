-- The default slicing: all ten measures by country, segment and month.
WITH sales AS (
    SELECT country, customer_segment, month_start, sum(order_value)::DECIMAL(20, 2) AS total_spend,
           count(*) AS total_orders, count(DISTINCT customer_id) AS active_customers
    FROM valid_orders LEFT JOIN segmented_customers USING (customer_id)
    GROUP BY ALL
), cells AS (
    SELECT country, customer_segment, month_start, max(total_spend) AS total_spend, max(total_orders) AS total_orders,
           max(active_customers) AS active_customers, max(previous_spend) AS previous_spend
    FROM (
        SELECT * FROM sales
        UNION ALL BY NAME
        SELECT country, customer_segment, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
               total_spend AS previous_spend
        FROM sales
    )
    WHERE month_start <= (SELECT max(order_day) FROM valid_orders)
    GROUP BY ALL
), people AS (
    SELECT country AS market, customer_segment AS segment, avg(recency) AS avg_recency_days,
           avg(frequency) AS avg_frequency, avg(monetary)::DOUBLE AS avg_customer_spend,
           sum(monetary)::DOUBLE AS spend, count(*) AS headcount
    FROM segmented_customers
    GROUP BY country, customer_segment
)
SELECT country, customer_segment, month_start, total_spend, total_orders, active_customers,
       coalesce(total_spend::DOUBLE / total_orders, 0) AS avg_order_value,
       avg_recency_days, avg_frequency, avg_customer_spend,
       CASE WHEN (SELECT sum(spend) FROM people) <> 0
            THEN spend / (SELECT sum(spend) FROM people) ELSE 0 END AS revenue_share,
       CASE WHEN (SELECT sum(headcount) FROM people) <> 0
            THEN headcount / (SELECT sum(headcount) FROM people) ELSE 0 END AS customer_share,
       coalesce((coalesce(total_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0), 0) AS mom_growth
FROM cells
LEFT JOIN people ON market IS NOT DISTINCT FROM country AND segment IS NOT DISTINCT FROM customer_segment
