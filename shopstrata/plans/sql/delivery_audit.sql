WITH outcomes AS (
    SELECT 'transactions' AS feed, file_name, received_at, status
    FROM ingest_transactions_csv JOIN transaction_csv_lines USING (line_id)
    UNION ALL
    SELECT 'customers', file_name, received_at, status
    FROM ingest_customers_csv JOIN customer_csv_lines USING (line_id)
)
SELECT feed, file_name, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS records,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'missing') AS missing,
       count(*) FILTER (status = 'bad_date') AS bad_date,
       count(*) FILTER (status = 'bad_number') AS bad_number,
       count(*) FILTER (status = 'too_long') AS too_long,
       count(*) FILTER (status <> 'ok') / count(*) AS rejected_share
FROM outcomes
GROUP BY feed, file_name
