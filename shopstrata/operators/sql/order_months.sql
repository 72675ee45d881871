-- Every month from the first order's to the last order's.
SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
FROM valid_orders
