WITH arrivals AS (
    SELECT customer_id, min(received_at) AS arrived_at
    FROM ingest_customers_csv JOIN customer_csv_lines USING (line_id)
    WHERE status = 'ok'
    GROUP BY customer_id
), releases AS (
    SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM dim_customers) THEN received_at
                   WHEN arrived_at IS NOT NULL THEN greatest(received_at, arrived_at) END AS released_at
    FROM stream_transactions_ingest LEFT JOIN arrivals USING (customer_id)
)
SELECT transaction_id, customer_id, order_value, released_at,
       CASE WHEN released_at = received_at THEN 'immediate' WHEN released_at > received_at THEN 'delayed'
            ELSE 'waiting' END AS status
FROM releases
