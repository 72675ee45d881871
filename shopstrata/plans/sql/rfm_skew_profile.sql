WITH amounts AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([recency::DOUBLE, frequency::DOUBLE, monetary::DOUBLE]) AS amount
    FROM scorable_customers
), forms AS (
    SELECT metric, unnest(['raw', 'log']) AS form, unnest([amount, ln(1 + amount)]) AS x FROM amounts
)
SELECT metric, form, count(*) AS customers, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_pop(x) AS std_value,
       CASE WHEN min(x) < max(x) THEN avg(pow(x - centre, 3)) / pow(stddev_pop(x), 3) END AS skewness_value
FROM (SELECT *, avg(x) OVER (PARTITION BY metric, form) AS centre FROM forms)
GROUP BY metric, form
