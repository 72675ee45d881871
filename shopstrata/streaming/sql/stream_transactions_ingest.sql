SELECT transaction_id, customer_id, transaction_date, order_value, items_count, category, line_id, received_at,
       count(*) OVER (PARTITION BY transaction_id) AS versions
FROM ingest_transactions_csv JOIN transaction_csv_lines USING (line_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
