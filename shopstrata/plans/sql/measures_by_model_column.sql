WITH people AS MATERIALIZED (FROM load_dim_customers_processed), facts AS MATERIALIZED (
    SELECT *, date_diff('month', transaction_date, max(transaction_date) OVER ()) AS months_ago
    FROM load_fact_transactions
), members AS (
    SELECT *,
           unnest(['signup_date', 'country', 'recency_days', 'frequency_orders', 'r_score', 'f_score', 'm_score',
                   'rfm_cell', 'rfm_score', 'customer_segment']) AS slice_column,
           unnest([signup_date::DATE::TEXT, country, recency_days::TEXT, frequency_orders::TEXT, r_score::TEXT,
                   f_score::TEXT, m_score::TEXT, rfm_cell, rfm_score::TEXT, customer_segment]) AS slice_value
    FROM people
), sliced AS (
    SELECT facts.*, slice_column, slice_value FROM members LEFT JOIN facts ON facts.customer_id = members.customer_id
    UNION ALL
    SELECT *, unnest(['transaction_date', 'items_count', 'category']),
           unnest([transaction_date::DATE::TEXT, items_count::TEXT, category])
    FROM facts
), sales AS (
    SELECT slice_column, slice_value, sum(order_value)::DECIMAL(20, 2) AS total_spend,
           nullif(count(order_value), 0) AS total_orders, nullif(count(DISTINCT customer_id), 0) AS active_customers,
           sum(order_value) FILTER (months_ago = 0 OR slice_column = 'transaction_date') AS current_spend,
           sum(order_value) FILTER (months_ago = 1) AS previous_month
    FROM sliced
    GROUP BY slice_column, slice_value
), compared AS (
    SELECT *, CASE WHEN slice_column <> 'transaction_date' THEN previous_month ELSE (
        SELECT sum(order_value) FROM facts WHERE transaction_date::DATE = try_cast(slice_value AS DATE) - INTERVAL 1 MONTH
    ) END AS previous_spend
    FROM sales
), profiles AS (
    SELECT slice_column, slice_value, {'recency': avg(recency_days), 'frequency': avg(frequency_orders),
                                       'spend': sum(monetary_spend)::DOUBLE, 'size': count(*)} AS own
    FROM members
    GROUP BY slice_column, slice_value
), described AS (
    SELECT *, (
        SELECT {'recency': avg(recency_days), 'frequency': avg(frequency_orders),
                'spend': sum(monetary_spend)::DOUBLE, 'size': count(*)} FROM people
    ) AS whole
    FROM compared LEFT JOIN profiles USING (slice_column, slice_value)
)
SELECT slice_column, slice_value, total_spend, total_orders, active_customers,
       coalesce(total_spend::DOUBLE / total_orders, 0) AS avg_order_value,
       part.recency AS avg_recency_days, part.frequency AS avg_frequency, part.spend / part.size AS avg_customer_spend,
       coalesce(part.spend / nullif(whole.spend, 0), 0) AS revenue_share, part.size / whole.size AS customer_share,
       coalesce((coalesce(current_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0), 0) AS mom_growth
FROM (SELECT *, coalesce(own, whole) AS part FROM described)
