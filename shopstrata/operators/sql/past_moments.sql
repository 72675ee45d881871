-- The times at which history is looked at: each month start, the reference time, and 90 days before that.
SELECT 'month' AS kind, (month_start + INTERVAL 1 MONTH)::TIMESTAMP AS moment FROM order_months
UNION ALL
SELECT 'now', max(transaction_date) + INTERVAL 1 DAY FROM valid_orders
UNION ALL
SELECT 'before', max(transaction_date) - INTERVAL 89 DAY FROM valid_orders
