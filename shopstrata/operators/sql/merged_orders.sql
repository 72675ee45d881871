-- The complete orders after all deliveries.
SELECT * FROM upsert_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND order_value IS NOT NULL
