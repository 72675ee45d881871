SELECT *,
       customers / sum(customers) OVER () AS customer_share,
       coalesce(total_spend::DOUBLE / nullif(sum(total_spend) OVER (), 0), 0) AS revenue_share,
       customers / sum(customers) OVER market AS customer_share_in_country,
       coalesce(total_spend::DOUBLE / nullif(sum(total_spend) OVER market, 0), 0) AS revenue_share_in_country
FROM (
    SELECT country, customer_segment, count(*) AS customers, sum(monetary)::DECIMAL(20, 2) AS total_spend
    FROM segmented_customers
    GROUP BY country, customer_segment
)
WINDOW market AS (PARTITION BY country)
