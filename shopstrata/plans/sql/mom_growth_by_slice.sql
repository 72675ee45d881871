WITH spend AS (
    SELECT country, category, month_start, sum(order_value)::DECIMAL(20, 2) AS total_spend
    FROM valid_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(month_start) FROM order_months)) AS month_start
    FROM (SELECT DISTINCT country, category FROM spend)
), series AS (
    SELECT g.*, total_spend,
           lag(total_spend) OVER (PARTITION BY g.country, g.category ORDER BY g.month_start) AS previous_spend
    FROM grid g
    LEFT JOIN spend s
      ON s.country IS NOT DISTINCT FROM g.country AND s.category IS NOT DISTINCT FROM g.category
     AND s.month_start = g.month_start
)
SELECT *, coalesce((coalesce(total_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0), 0) AS mom_growth
FROM series
