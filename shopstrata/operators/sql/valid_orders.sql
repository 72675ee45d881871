-- Rows with a buyer, a time and a value, each order once.
SELECT DISTINCT *, transaction_date::DATE AS order_day, date_trunc('month', transaction_date)::DATE AS month_start
FROM raw_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND order_value IS NOT NULL
