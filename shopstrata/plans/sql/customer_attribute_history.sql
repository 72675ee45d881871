WITH records AS (
    SELECT *, NULL::TIMESTAMP AS received_at FROM dim_customers
    UNION ALL
    SELECT customer_id, name, email, signup_date, country, received_at
    FROM ingest_customers_csv JOIN customer_csv_lines USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY line_id DESC) = 1
), changes AS (
    SELECT * FROM records
    QUALIFY (name, email, signup_date, country) IS DISTINCT FROM
            lag((name, email, signup_date, country)) OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST)
), versions AS (
    SELECT customer_id, (row_number() OVER history)::INT AS version, name, email, signup_date, country,
           CASE WHEN row_number() OVER history > 1 THEN received_at END AS valid_from,
           lead(received_at) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY received_at NULLS FIRST)
)
SELECT v.*, count(order_value) AS total_orders, coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_spend
FROM versions v
LEFT JOIN merged_orders o ON o.customer_id = v.customer_id AND transaction_date >= coalesce(valid_from, '-infinity')
                         AND transaction_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
