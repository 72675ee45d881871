WITH bought AS (
    SELECT customer_id, category
    FROM buyer_categories JOIN segmented_customers USING (customer_id)
    WHERE customer_segment = 'Loyalists'
), together AS (
    SELECT a.category, b.category AS other, count(*) AS loyalists
    FROM bought a JOIN bought b USING (customer_id)
    GROUP BY ALL
), scored AS (
    SELECT customer_id, other AS category, sum(loyalists)::BIGINT AS score
    FROM bought JOIN together USING (category)
    GROUP BY customer_id, other
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, category)::INT AS slot,
       category, score
FROM scored ANTI JOIN bought USING (customer_id, category)
QUALIFY slot <= 3
