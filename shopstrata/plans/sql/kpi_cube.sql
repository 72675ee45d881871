SELECT grouping(month_start) = 0 AS by_month, grouping(country) = 0 AS by_country,
       grouping(category) = 0 AS by_category,
       month_start, country, category, sum(order_value)::DECIMAL(20, 2) AS total_spend, count(*) AS total_orders,
       count(DISTINCT customer_id) AS active_customers, avg(order_value)::DOUBLE AS avg_order_value
FROM valid_orders LEFT JOIN dim_customers USING (customer_id)
GROUP BY CUBE (month_start, country, category)
HAVING count(*) > 0
