WITH delivered AS (
    SELECT customer_id, name, email, signup_date, country
    FROM ingest_customers_csv JOIN customer_csv_lines USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, line_id DESC) = 1
), changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM dim_customers)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM dim_customers)
               THEN 'updated' ELSE 'inserted' END AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_customers ANTI JOIN changed USING (customer_id)
