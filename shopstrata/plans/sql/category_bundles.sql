WITH RECURSIVE held AS (
    SELECT customer_id, [category] AS bundle FROM buyer_categories
    UNION ALL
    SELECT customer_id, list_append(bundle, category)
    FROM held JOIN buyer_categories USING (customer_id)
    WHERE len(bundle) < 4 AND category > bundle[-1]
)
SELECT bundle[1] AS category_1, bundle[2] AS category_2, bundle[3] AS category_3, bundle[4] AS category_4,
       count(*) AS buyers, count(*) / (SELECT count(DISTINCT customer_id) FROM buyer_categories) AS support
FROM held
WHERE len(bundle) > 1
GROUP BY bundle
HAVING 100 * count(*) >= (SELECT count(DISTINCT customer_id) FROM buyer_categories)
