-- Customers without a null or negative metric.
SELECT * FROM customer_metrics WHERE recency >= 0 AND monetary >= 0
