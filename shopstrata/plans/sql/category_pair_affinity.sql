WITH bought AS (SELECT *, count(*) OVER (PARTITION BY category) AS buyers FROM buyer_categories)
SELECT a.category, b.category AS other_category, count(*) AS buyers_both, count(*) / a.buyers AS confidence,
       confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM buyer_categories)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category <> b.category
GROUP BY a.category, b.category, a.buyers, b.buyers
