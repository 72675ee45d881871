SELECT transaction_id, customer_id, transaction_date, order_value,
       lag(transaction_date) OVER history AS previous_order,
       ((epoch_us(transaction_date) - epoch_us(previous_order)) // 86400000000)::INT AS silent_days
FROM valid_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
QUALIFY transaction_date > previous_order + INTERVAL 200 DAY
