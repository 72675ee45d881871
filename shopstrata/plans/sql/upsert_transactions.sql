WITH delivered AS (SELECT * EXCLUDE (line_id, received_at, versions) FROM stream_transactions_ingest),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM raw_transactions)
SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM raw_transactions)
               THEN 'updated' ELSE 'inserted' END AS change_type
FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM raw_transactions ANTI JOIN changed USING (transaction_id)
