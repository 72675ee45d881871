SELECT customer_id, max(transaction_date) AS last_order,
       (1 + (max(epoch_us(last_order)) OVER () - epoch_us(last_order)) // 86400000000)::INT AS recency,
       count(*) AS frequency, sum(order_value)::DECIMAL(20, 2) AS monetary
FROM merged_orders
GROUP BY customer_id
