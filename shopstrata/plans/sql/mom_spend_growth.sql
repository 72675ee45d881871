SELECT *, coalesce((coalesce(total_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0), 0) AS mom_growth
FROM (
    SELECT month_start, sum(order_value)::DECIMAL(20, 2) AS total_spend,
           lag(total_spend) OVER (ORDER BY month_start) AS previous_spend
    FROM order_months LEFT JOIN valid_orders USING (month_start)
    GROUP BY month_start
)
