WITH records AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS well_formed,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM transaction_csv_lines
    WHERE line NOT IN ('', 'TransactionID,CustomerID,TransactionDate,OrderValue,ItemsCount,Category')
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_contains(f, '') THEN 'missing'
                WHEN f[3] < '0001' OR length(f[3]) <> 19
                  OR strftime(try_cast(f[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[3] THEN 'bad_date'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,8}(\.[0-9]{1,2})?')
                  OR NOT regexp_full_match(f[5], '-?[0-9]{1,9}') THEN 'bad_number'
                WHEN length(f[1]) > 10 OR length(f[2]) > 10 OR length(f[6]) > 50 THEN 'too_long'
                ELSE 'ok' END AS status,
           f
    FROM records
)
SELECT line_id, status, v[1] AS transaction_id, v[2] AS customer_id, v[3]::TIMESTAMP AS transaction_date,
       v[4]::DECIMAL(10, 2) AS order_value, v[5]::INT AS items_count, v[6] AS category
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)
