WITH running AS (
    SELECT monetary, row_number() OVER richest AS customers, sum(monetary) OVER richest AS spend,
           sum(monetary) OVER () AS total
    FROM buyer_metrics
    WINDOW richest AS (ORDER BY monetary DESC, customer_id)
), wanted AS (
    SELECT top::INT AS top_percent, ceil((SELECT count(*) FROM buyer_metrics) * top / 100)::BIGINT AS customers
    FROM generate_series(1, 100) t(top)
)
SELECT top_percent, customers, spend::DECIMAL(20, 2) AS cumulative_spend, monetary AS min_monetary,
       coalesce(spend::DOUBLE / nullif(total, 0), 0) AS revenue_share
FROM wanted JOIN running USING (customers)
