WITH tallies AS (
    SELECT 'dim_customers' AS table_name, count(*) AS rows_checked, map {
        'customer_id not_null': count(*) - count(customer_id),
        'name not_null': count(*) - count(name),
        'email not_null': count(*) - count(email),
        'signup_date not_null': count(*) - count(signup_date),
        'country not_null': count(*) - count(country),
        'customer_id max_length': count(*) FILTER (length(customer_id) > 10),
        'name max_length': count(*) FILTER (length(name) > 100),
        'email max_length': count(*) FILTER (length(email) > 100),
        'country max_length': count(*) FILTER (length(country) > 50),
        'customer_id primary_key': count(*) - count(DISTINCT customer_id)
    } AS counts
    FROM dim_customers
    UNION ALL
    SELECT 'raw_transactions', count(*), map {
        'transaction_id not_null': count(*) - count(transaction_id),
        'customer_id not_null': count(*) - count(customer_id),
        'transaction_date not_null': count(*) - count(transaction_date),
        'order_value not_null': count(*) - count(order_value),
        'items_count not_null': count(*) - count(items_count),
        'category not_null': count(*) - count(category),
        'transaction_id max_length': count(*) FILTER (length(transaction_id) > 10),
        'customer_id max_length': count(*) FILTER (length(customer_id) > 10),
        'category max_length': count(*) FILTER (length(category) > 50),
        'transaction_id primary_key': count(*) - count(DISTINCT transaction_id),
        'customer_id foreign_key': count(customer_id)
            FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customers))
    }
    FROM raw_transactions
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name, split_part(entry.key, ' ', 2) AS rule,
       entry.value AS violations, rows_checked
FROM (SELECT *, unnest(map_entries(counts)) AS entry FROM tallies)
