SELECT DISTINCT *
FROM raw_transactions
WHERE length(transaction_id) <= 10 AND length(customer_id) <= 10 AND length(category) <= 50
  AND transaction_date IS NOT NULL AND order_value IS NOT NULL AND items_count IS NOT NULL
  AND customer_id IN (
      SELECT customer_id
      FROM customer_metrics
      WHERE length(name) <= 100 AND length(email) <= 100 AND length(country) <= 50 AND signup_date IS NOT NULL
        AND monetary BETWEEN 0 AND 9999999999.99
  )
