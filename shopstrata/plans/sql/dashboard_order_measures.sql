WITH described AS (
    SELECT o.*, country, customer_segment FROM valid_orders o LEFT JOIN segmented_customers USING (customer_id)
)
SELECT view_name, sum(order_value)::DECIMAL(20, 2) AS total_spend, nullif(count(transaction_id), 0) AS total_orders,
       nullif(count(DISTINCT customer_id), 0) AS active_customers,
       coalesce(avg(order_value), 0)::DOUBLE AS avg_order_value
FROM report_filters v
LEFT JOIN described o
  ON (v.country IS NULL OR v.country = o.country)
 AND (v.customer_segment IS NULL OR v.customer_segment = o.customer_segment)
 AND (v.category IS NULL OR v.category = o.category)
 AND (date_from IS NULL OR order_day >= date_from)
 AND (date_to IS NULL OR order_day <= date_to)
GROUP BY view_name
