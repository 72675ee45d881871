-- The distinct categories that each buyer has ordered from.
SELECT DISTINCT customer_id, category FROM valid_orders WHERE category IS NOT NULL
