WITH records AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM customer_csv_lines
    WHERE line NOT IN ('', 'CustomerID,Name,Email,SignupDate,Country')
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_contains(f, '') THEN 'missing'
                WHEN f[4] < '0001' OR length(f[4]) <> 19
                  OR strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[4] THEN 'bad_date'
                WHEN length(f[1]) > 10 OR length(f[2]) > 100 OR length(f[3]) > 100 OR length(f[5]) > 50 THEN 'too_long'
                ELSE 'ok' END AS status,
           f
    FROM records
)
SELECT line_id, status, v[1] AS customer_id, v[2] AS name, v[3] AS email, v[4]::TIMESTAMP AS signup_date,
       v[5] AS country
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)
