WITH amounts AS (
    SELECT kind, unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([recency, frequency, monetary]) AS amount
    FROM past_metrics
    WHERE kind <> 'month'
), covered AS (
    SELECT metric, amount, count(*) OVER (PARTITION BY metric ORDER BY amount) AS at_or_below,
           count(*) OVER (PARTITION BY metric) AS everyone
    FROM amounts
    WHERE kind = 'before'
), edges AS (
    SELECT metric, [min(amount) FILTER (5 * at_or_below >= everyone),
                    min(amount) FILTER (5 * at_or_below >= 2 * everyone),
                    min(amount) FILTER (5 * at_or_below >= 3 * everyone),
                    min(amount) FILTER (5 * at_or_below >= 4 * everyone)] AS cuts
    FROM covered
    GROUP BY metric
), binned AS (
    SELECT kind, metric, 1 + len([cut FOR cut IN cuts IF amount > cut]) AS bin FROM amounts JOIN edges USING (metric)
), counts AS (
    SELECT metric, bin::INT AS bin, count(*) FILTER (kind = 'before') AS customers_before,
           count(*) FILTER (kind = 'now') AS customers_now
    FROM (SELECT metric, unnest([1, 2, 3, 4, 5]) AS bin FROM edges) LEFT JOIN binned USING (metric, bin)
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(customers_before, 0) / sum(customers_before) OVER (PARTITION BY metric) AS p,
           nullif(customers_now, 0) / sum(customers_now) OVER (PARTITION BY metric) AS q
    FROM counts
)
SELECT metric, bin, customers_before, customers_now, (q - p) * ln(q / p) AS drift FROM shares
